"""From raw documents to packed training sequences.

Five steps, each working on all that the one before kept: toxic documents go,
one document of each group of near duplicates stays, personal data is
replaced, sources are mixed to their target shares, and the result is packed
into fixed-length token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.mixing import mix_documents
from feedlens.llm.near_duplicates import near_duplicate_groups
from feedlens.llm.packing import pack_documents
from feedlens.llm.private_data import sanitise
from feedlens.llm.toxicity import fit_toxicity, without_toxic
from feedlens.session import store
from feedlens.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows with one of ``ids``; rows without a doc_id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is more likely toxic than not."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group,
    linked from 80 % similarity, and one of the rows that repeat a doc_id and its text."""
    kept = _without(docs, near_duplicate_groups(docs, percent=80).where(~F.col("kept")))
    return kept.withColumn("_row", F.xxhash64("doc_id", "text")).dropDuplicates(["_row"]).drop("_row")


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and the words that disclose it."""
    return sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until sources have their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
