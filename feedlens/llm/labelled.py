"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id, divisor: int):
    """CRC-32 of a doc_id's decimal text modulo ``divisor``: a fixed split of documents."""
    return F.crc32(doc_id.cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` documents labelled 0 or 1.

    The sample depends on doc_ids alone.  Its size is bounded, so the labels
    are broadcast to the documents.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
