"""Mixing sources to target shares with a low-discrepancy schedule.

The targets of all sources, laid end to end, form a line that is cut into
slots of equally many words.  The mix reads them in van der Corput order: slot
t is the piece whose number has the binary digits of t mirrored.  So every
stretch of the mix is close to the targets, not only the whole.  A piece across
the border of two sources holds words of both, hence each source gives exactly
its target, however small.  A source's slots take its documents in shuffled
order, one after the other, and start over when they are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.text_columns import word_count
from feedlens.session import store
from feedlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Words of a slot; slots grow where there would be more than 2^SLOT_BITS.
SLOT_WORDS = 256
SLOT_BITS = 18
# Documents whose shuffled order one task works out.
BUCKET_ROWS = 4_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size) with the words each source is to give (target).

    Sources in code point order, NULL last, weigh ``weights`` in turn and
    share the total size.  None exceeds MOST_REPEATS times its own size; what
    it cannot give goes to the others by weight.  One row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    most = F.col("source_size") * F.lit(float(MOST_REPEATS))
    weighed = sizes.withColumn("weight", weight).withColumn("most", most)
    # Sources fill up in order of most / weight.  While the first k are full,
    # the others stand at (total - what those give) / (weights left) words per
    # weight; the level that fits all limits is the largest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    given = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - given) / left
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "target"))


def _given(target: Column) -> Column:
    """Whole words for a target; a source with any target gives one at least."""
    return F.when(target > 0, F.greatest(F.lit(1), F.round(target))).otherwise(0).cast("long")


def slot_size(total: int) -> tuple[int, int]:
    """(binary digits of the slot numbers, words of a slot) for a mix of ``total`` words."""
    bits = max(1, min(SLOT_BITS, (total // SLOT_WORDS).bit_length()))
    return bits, max(1, -(-total // 2 ** bits))


def mixing_schedule(targets: DataFrame, bits: int, width: int) -> DataFrame:
    """The mix slot by slot: slot, source, offset, first_word, n_words.

    offset is where the source's words begin in the slot; first_word counts on
    through the source's repeats.
    """
    given = _given(F.col("target"))
    upto = F.sum(given).over(Window.orderBy(F.col("source").asc_nulls_last())
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = targets.select("source", given.alias("given"), upto.alias("to")).where("given > 0")
    start = F.col("to") - F.col("given")
    pieces = line.select("source", start.alias("from"), "to", F.explode(F.sequence(
        F.floor(start / width), F.floor((F.col("to") - 1) / width))).alias("piece"))
    begin = F.greatest("from", F.col("piece") * width)
    mirrored = F.conv(F.reverse(F.lpad(F.bin("piece"), bits, "0")), 2, 10).cast("long")
    slots = pieces.select(mirrored.alias("slot"), "source", (begin - F.col("piece") * width).alias("offset"),
                          (F.least("to", (F.col("piece") + 1) * width) - begin).alias("n_words"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.withColumn("first_word", F.coalesce(F.sum("n_words").over(before), F.lit(0)))


def _placed(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """``docs`` with _mix: size, source_size, target, given (words the mix takes
    from the source) and start (the document's first word in the shuffled source);
    the schedule, each slot once for every block of ``width`` words of its source
    that it touches; and the width."""
    size = word_count(F.col("text"))
    turn = F.xxhash64("doc_id", F.lit(seed))
    sizes = store(docs.select("source", turn.alias("turn"), size.alias("size")), "sizes")
    buckets = max(1, sizes.count() // BUCKET_ROWS)
    bucket = lambda t: F.pmod(t, F.lit(buckets))
    parts = sizes.groupBy("source", bucket(F.col("turn")).alias("bucket")).agg(F.sum("size").alias("n"))
    parts = store(parts, "sizes")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    targets = store(source_targets(parts.groupBy("source").agg(F.sum("n").alias("source_size"))), "targets")
    facts = (targets.alias("t").join(parts.alias("p"), F.col("t.source").eqNullSafe(F.col("p.source")))
             .select(F.col("t.source").alias("_source"), F.col("p.bucket").alias("_bucket"),
                     F.struct("source_size", "target", _given(F.col("target")).alias("given"), "before").alias("_facts")))
    order = (Window.partitionBy("source", "_bucket").orderBy("_turn", "doc_id", "_size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (docs.withColumn("_turn", turn).withColumn("_size", size).withColumn("_bucket", bucket(F.col("_turn")))
              .withColumn("_upto", F.sum("_size").over(order)))
    start = F.col("_facts.before") + F.col("_upto") - F.col("_size")
    placed = (placed.withColumnRenamed("_bucket", "_own")
              .join(facts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_own") == F.col("_bucket")))
              .withColumn("_mix", F.struct(F.col("_size").alias("size"), "_facts.source_size", "_facts.target",
                                           "_facts.given", start.alias("start")))
              .drop("_turn", "_size", "_own", "_upto", "_source", "_bucket", "_facts"))
    bits, width = slot_size(targets.agg(F.sum(_given(F.col("target")))).first()[0] or 0)
    slots = store(mixing_schedule(targets, bits, width), "schedule")
    last = F.col("first_word") + F.col("n_words") - 1
    slots = slots.select(F.struct("slot", "offset", "first_word", "n_words").alias("_slot"), F.col("source").alias("_source"),
                         F.explode(F.sequence(F.floor(F.col("first_word") / width), F.floor(last / width))).alias("_block"))
    return placed, slots, width


def mixing_amounts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (in words) and
    places, its pieces in the mix: slot, offset in the slot, first_word in the
    document, n_words.  All pieces by slot and offset are the mix.

    ``docs`` needs doc_id, text and source.  NULL is a source of its own;
    NULL and blank texts have size 0 and give nothing; repeated rows count
    each on their own.  The order within a source depends on doc_id and
    ``seed`` alone, so reruns agree.  An empty table gives no row.
    """
    placed, slots, width = _placed(docs.select("doc_id", "text", "source"), seed)
    placed = store(placed.select("doc_id", "source", "_mix.*"), "placed")
    facts = ["doc_id", "size", "source_size", "target"]
    reached = (F.col("size") > 0) & (F.col("start") < F.col("given"))
    rounds = F.floor((F.col("given") - 1 - F.col("start")) / F.col("source_size"))
    ranges = (placed.where(reached).withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), rounds)))
              .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "given"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width)))))
    slot = F.col("_slot")
    first = F.greatest("begin", slot["first_word"])
    n_words = F.least("end", slot["first_word"] + slot["n_words"]) - first
    # A document and a slot may share two blocks; their first common word lies in one.
    pieces = (ranges.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
              .where((n_words > 0) & (F.floor(first / width) == F.col("block")))
              .select(*facts, "source", "start", F.struct(
                  slot["slot"].alias("slot"), (slot["offset"] + first - slot["first_word"]).alias("offset"),
                  (first - F.col("begin")).alias("first_word"), n_words.alias("n_words")).alias("piece")))
    # Documents with words begin at different words of their source.
    taken = (pieces.groupBy(*facts, "source", "start")
             .agg(F.sum("piece.n_words").alias("taken"), F.array_sort(F.collect_list("piece")).alias("places"))
             .select(*facts, "taken", "places"))
    nothing = F.array().cast("array<struct<slot:long,offset:long,first_word:long,n_words:long>>")
    return taken.unionByName(placed.where(~F.coalesce(reached, F.lit(False))).select(
        *facts, F.lit(0).cast("long").alias("taken"), nothing.alias("places")))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus in whole documents, in the order of the mix, with the
    columns of ``docs``.

    A document comes once for every round of its source that the mix has
    begun before the document's middle word, and stands in the slot of that
    word; those the mix does not reach are left out, but each source keeps its
    first.  Documents without words add nothing to any share and stay once.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Places are worked out without the texts, which join them by a hash of the
    # whole row; equal rows may stand in for each other.
    keyed = docs.withColumns({"_key": F.xxhash64(*columns), "_key2": F.xxhash64(F.lit(1), *columns)})
    placed, slots, width = _placed(keyed.select("_key", "_key2", "doc_id", "text", "source"), seed)
    mix = F.col("_mix")
    middle = mix["start"] + F.floor(mix["size"] / 2)
    copies = F.when(mix["size"] == 0, F.lit(1)).otherwise(F.greatest(
        F.when(mix["start"] == 0, 1).otherwise(0), F.ceil((mix["given"] - middle) / mix["source_size"]))).cast("int")
    word = F.least(middle + F.col("_round") * mix["source_size"], mix["given"] - 1)
    # Documents without words belong to no block and go to a slot by chance.
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2 ** SLOT_BITS))
    rows = (placed.withColumn("_round", F.explode(F.slice(F.array(*map(F.lit, range(MOST_REPEATS))), 1, copies)))
            .withColumn("_word", F.when(mix["size"] > 0, word))
            .withColumn("_at", F.coalesce(F.floor(F.col("_word") / width), -1 - chance)))
    slot = F.col("_slot")
    outside = (F.col("_word") < slot["first_word"]) | (F.col("_word") >= slot["first_word"] + slot["n_words"])
    place = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_block")) & ~outside
    order = rows.join(slots, place, "left").select(
        "_key", "_key2", F.coalesce(slot["slot"], chance).alias("_slot"),
        (slot["offset"] + F.col("_word") - slot["first_word"]).alias("_offset"))
    return (keyed.dropDuplicates(["_key", "_key2"]).join(order, ["_key", "_key2"])
            .orderBy("_slot", "_offset", "doc_id").select(*columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them, and where they stand in it."""
    return mixing_amounts(read_table(spark, data_dir, "documents"))
