"""Catalogue of the fields that occur in raw documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json_fields import DETAIL_PATHS, TIME_PATH, with_document
from feedlens.session import store

_COUNTS = ["n_docs", "first_seen", "last_seen"]


def _type(node: Column) -> Column:
    kind = F.schema_of_variant(node)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").otherwise("number"))


def _members(objects: DataFrame) -> DataFrame:
    """The members of each object ``node``, one level down."""
    explode = objects.sparkSession.tvf.variant_explode(F.col("node").outer())
    key = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
    return (objects.select("path", "node", *_COUNTS).lateralJoin(explode)
            .select(F.concat("path", F.lit("/"), key).alias("path"), F.col("value").alias("node"),
                    _type(F.col("value")).alias("type"), *_COUNTS))


def document_field_catalog(raw: DataFrame, payload_col: str = "data") -> DataFrame:
    """Every field of the valid documents with its types, the number of
    documents that have it and the first and last file time.

    A path is the keys from the top, each after '/', with '~' written '~0'
    and '/' written '~1'.  Array elements are not entered.  ``mapped`` tells
    whether the detail rows read the field.

    Documents are summed up by layout (their fields and types), and the fields
    are listed from one document of each layout, level by level.
    """
    document = F.variant_get("__doc", "$[0]", "variant")
    valid = with_document(raw.select("doc_id", "file_time", payload_col), payload_col).where(F.col("__doc").isNotNull())
    layouts = store(valid.groupBy(F.schema_of_variant(document).alias("layout"))
                    .agg(F.count(F.lit(1)).alias("n_docs"), F.min("file_time").alias("first_seen"),
                         F.max("file_time").alias("last_seen"), F.min("doc_id").alias("doc_id"))
                    .drop("layout"), "layouts")
    examples = with_document(raw.select("doc_id", payload_col).join(layouts, "doc_id"), payload_col)
    level = store(_members(examples.select(F.lit("").alias("path"), document.alias("node"), *_COUNTS)), "fields")
    fields = level.drop("node")
    while not (objects := level.where("type = 'object'")).isEmpty():
        level = store(_members(objects), "fields")
        fields = fields.unionByName(level.drop("node"))
    mapped = [path[1:].replace(".", "/") for path in (TIME_PATH, *(path for _, path in DETAIL_PATHS))]
    return (fields.groupBy("path", "type")
            .agg(F.sum("n_docs").alias("n_docs"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"))
            .withColumn("mapped", F.col("path").isin(mapped)))
