"""A Merkle manifest of a dataset: one root, and a proof for every document.

Documents are the leaves of one hash tree per source, in doc_id order, and the
sources' roots are the leaves of the tree above.  Where a leaf stands follows
from rank queries instead of a sort: every source has a bitmap of its doc_ids,
merged from partial ones and stored without its empty words, and a directory of
how many documents come before each word.  The place then decides the slot that
a hash takes among the sixteen of its run, and every level reduces runs to one
hash each.

Sources of any size spread over all tasks, since words and runs are the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.sequence import global_row_number, group_row_number
from feedlens.session import store
from feedlens.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes hashed together, and digits of the binary word number that one step of
# the directory covers.
RUN = 16
DIRECTORY_BITS = 12

_SIDES = "array<struct<left:string,right:string>>"


def leaf_hash(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes before it;
    ``changed`` stands in for columns of the same name."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def _directory(counts: DataFrame, key: str, steps: int = 3) -> DataFrame:
    """Adds ``before``, the sum of rows over smaller keys of the same tree, and
    ``n``, the sum over the whole tree.  A tree's keys are summed up in blocks,
    these in larger blocks, and so on, so no task sees all of a large tree."""
    upto = lambda *by: F.coalesce(F.sum("rows").over(Window.partitionBy("tree", *by).orderBy(key).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    if not steps:
        return counts.withColumn("before", upto()).withColumn("n", F.sum("rows").over(Window.partitionBy("tree")))
    block = f"{key}_block"
    blocked = counts.withColumn(block, F.shiftright(key, DIRECTORY_BITS))
    above = _directory(blocked.groupBy("tree", block).agg(F.sum("rows").alias("rows")), block, steps - 1)
    return (blocked.withColumn("inside", upto(block)).join(above.drop("rows"), ["tree", block])
            .withColumn("before", F.col("before") + F.col("inside")).drop(block, "inside"))


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 by doc_id within ``tree``, and ``n``, the tree's size.  Rows without a doc_id
    come first; rows that share one follow each other by hash."""
    bit = F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int")
    # The word number of a missing doc_id lies below all others.
    keyed = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(-2 ** 58 - 1))).withColumn("bit", bit)
    words = keyed.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count(F.lit(1)).alias("rows"))
    directory = _directory(store(words, "doc-id-words"), "word")
    found = store(keyed.join(directory, ["tree", "word"]), "leaf-words")
    single = F.bit_count("bits") == F.col("rows")
    lower = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    ranked = found.where(single).withColumn("place", F.col("before") + lower)
    # A bitmap cannot tell rows of the same doc_id apart.
    shared = found.where(~single)
    if not shared.isEmpty():
        numbered = group_row_number(shared, ["tree", "word"], ["doc_id", "hash"], "number")
        ranked = ranked.unionByName(numbered.withColumn("place", F.col("before") + F.col("number") - 1).drop("number"))
    return ranked.drop("word", "bit", "bits", "rows", "before")


class HashTrees:
    """Hash trees over nodes (tree, place, n, hash, item): n is the number of
    leaves of the tree, item whatever a leaf carries along."""

    def __init__(self, leaves: DataFrame) -> None:
        self._levels, self._runs = [leaves], []
        most = leaves.agg(F.max("n")).first()[0] or 0
        while most > 1:
            most = -(-most // RUN)
            slot = F.struct("place", "hash", "item")
            runs = (self._levels[-1].where("n > 1")
                    .groupBy("tree", F.floor(F.col("place") / RUN).alias("run"), F.ceil(F.col("n") / RUN).alias("above"))
                    .agg(F.array_sort(F.collect_list(slot)).alias("slots")))
            self._runs.append(store(runs, "runs"))
            self._levels.append(self._runs[-1].select(
                "tree", F.col("run").alias("place"), F.col("above").alias("n"),
                F.sha2(F.array_join("slots.hash", ""), 256).alias("hash"), F.lit(None).cast("int").alias("item")))

    def roots(self) -> DataFrame:
        """(tree, hash) of every tree; a lone leaf is its own root."""
        tops = [level.where("n = 1").select("tree", "hash") for level in self._levels]
        for more in tops[1:]:
            tops[0] = tops[0].unionByName(more)
        return tops[0]

    def leaves(self, above: DataFrame) -> DataFrame:
        """Every leaf (hash, item) with ``above``'s facts of its tree and sides,
        the hashes left and right of the way from the leaf to the root.

        ``above`` has a row per tree: tree, facts, and sides above its root.
        """
        found = None
        for at in range(len(self._levels) - 1, -1, -1):
            own = self._levels[at].where("n = 1").join(above, "tree").select("tree", "place", "hash", "item", "facts", "sides")
            if found is not None:
                hashes = F.col("slots.hash")
                beside = F.struct(F.array_join(F.slice(hashes, 1, F.col("slot")), "").alias("left"),
                                  F.array_join(F.slice(hashes, F.col("slot") + 2, RUN), "").alias("right"))
                up = found.select("tree", F.col("place").alias("run"), "facts", "sides")
                below = (self._runs[at].join(up, ["tree", "run"]).select("*", F.posexplode("slots").alias("slot", "node"))
                         .select("tree", "node.*", "facts", F.concat(F.array(beside), "sides").alias("sides")))
                own = own.unionByName(below)
            found = own
        return found


def dataset_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, lang, n_chars, text): doc_id, leaf,
    subroot (its source's root), root, proof_sha256 (digest of the hashes beside
    its way to the root), folded_root and verified.

    ``received`` is the hash of the document as it arrived, by default the leaf;
    it is folded with the proof, and verified tells whether that gives the root.
    A source that is NULL comes before all others.  Rows without a doc_id come
    first in their source, rows that share one in the order of their hashes, so
    repeated rows are leaves of their own.  An empty table gives no row.
    """
    # Keeps the bytewise order of sources, with NULL first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    leaf = leaf_hash()
    hashed = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf.alias("hash"),
                               (leaf if received is None else received).alias("received")), "leaves")
    documents = HashTrees(store(leaf_places(hashed).select("tree", "place", "n", "hash", F.struct("doc_id", "received").alias("item")),
                                "leaves"))
    roots = store(documents.roots(), "source-roots")
    numbered = global_row_number(roots, ["tree"], "number")
    sources = HashTrees(numbered.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(roots.count()).alias("n"),
                                        "hash", F.col("tree").alias("item")))
    top = sources.roots().select("tree", F.col("hash").alias("facts"), F.array().cast(_SIDES).alias("sides"))
    above = store(sources.leaves(top).select(F.col("item").alias("tree"), F.struct(F.col("hash").alias("subroot"), F.col("facts").alias("root"))
                                             .alias("facts"), "sides"), "source-proofs")
    beside = F.array_join(F.transform("sides", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("sides", F.col("item.received"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    return (documents.leaves(above)
            .select("item.doc_id", F.col("hash").alias("leaf"), "facts.subroot", "facts.root",
                    F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def checked_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which every
    fifth, by a hash of doc_id, has lost its capital letters."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lost = leaf_hash(text=F.translate("text", capitals, capitals.lower()))
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lost).otherwise(leaf_hash())
    return dataset_manifest(read_table(spark, data_dir, "documents"), received)
