"""A raw table kept unique by log entry id.

Reloaded files, copied files and lines written twice carry the same entry id
(the document's top-level ``id``), so keying the table by it makes loads
idempotent.  Documents without a non-empty text id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json_fields import with_document


def entries(lines: DataFrame, order: list[str]) -> DataFrame:
    """(entry_id, data, copies): the first document of each id in ``order``."""
    parsed = with_document(lines, "data", "__doc")
    value = F.variant_get("__doc", "$[0].id", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("__doc", "$[0].id", "string"))
    return (parsed.withColumn("entry_id", text).where(F.col("entry_id") != "").groupBy("entry_id")
            .agg(F.min_by("data", F.struct(*order)).alias("data"), F.count(F.lit(1)).alias("copies")))


def merge_entries(table: DataFrame, new: DataFrame) -> DataFrame:
    """``table`` after merging ``new`` (both as returned by :func:`entries`):
    unseen ids are inserted; seen ones keep their document and add the copies."""
    both = table.withColumn("age", F.lit(0)).unionByName(new.withColumn("age", F.lit(1)))
    return both.groupBy("entry_id").agg(F.min_by("data", "age").alias("data"), F.sum("copies").alias("copies"))
