"""Finding and removing personal data, and the words that give it away.

Four patterns find e-mail addresses, IP addresses, payment card numbers and
phone numbers.  Then the corpus tells which words reveal one of these values,
or the group it belongs to: the domain of an address, a network, a card's
issuer, a phone's area.  For such an entity v and a word w anywhere in the same
text, pointwise mutual information log(N n(v,w) / n(v) n(w)), divided by the
information of v itself, log(N / n(v)), is 1 if w occurs in no document
without v.  Words above a threshold disclose v and are removed wherever they
stand.  A word must share several different texts with v, and more than
chance would bring together, before its counts mean anything.

All steps are DataFrame operations; entities and words are counted with
partial aggregation, so a value that a third of all documents repeat is
summed up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.text_columns import bound
from feedlens.session import store
from feedlens.sources.tables import read_table

# Where runs of a pattern may begin is stated with look-behinds, so that a
# long run of word characters or digits is tried once, not from every place.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SMALL_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

WORD = r"[\p{L}\p{M}]+"

# Different texts that a word must share with an entity.
SUPPORT = 3
# Share of an entity's information that a word may give away.
DISCLOSURE = 0.9

_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digit = lambda digits, i: F.substring(digits, i + 1, 1).cast("int")

    def total(digits: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), lambda i: F.when(i % 2 == 0, digit(digits, i))
                           .otherwise(2 * digit(digits, i) - F.when(digit(digits, i) > 4, 9).otherwise(0)))
        return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0

    return bound(F.reverse(_digits(value)), total)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern as (start, end, value), in code points."""

    def locate(found: Column) -> Column:
        def place(between: Column) -> Column:
            def step(acc: Column, i: Column) -> Column:
                start = acc["at"] + F.char_length(F.get(between, i))
                end = start + F.char_length(F.get(found, i))
                span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
                return F.struct(end.alias("at"), F.array_append(acc["out"], span).alias("out"))

            nothing = F.struct(F.lit(0).alias("at"),
                               F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), nothing, step, lambda acc: acc["out"])

        return F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), place)).otherwise(
            F.array().cast("array<struct<start:int,end:int,value:string>>"))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)


def base_spans(text: Column) -> Column:
    """Personal data by pattern: (start, kind as its place in KINDS, end, value), by start."""
    text = F.coalesce(text, F.lit(""))

    def kind(number: int, pattern: str, needs: str | None, valid) -> Column:
        found = F.filter(matches(text, pattern), lambda m: valid(m["value"])) if valid else matches(text, pattern)
        tagged = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"),
                                                       m["end"].alias("end"), m["value"].alias("value")))
        return F.when(F.contains(text, F.lit(needs)), tagged).otherwise(F.array().cast(_SPAN)) if needs else tagged

    return F.array_sort(F.concat(
        kind(0, EMAIL, "@", None), kind(1, IP, ".", lambda v: v.rlike(SMALL_PARTS)), kind(2, CARD, None, _passes_luhn),
        kind(3, PHONE, "+", lambda v: F.length(_digits(v)).between(9, 15))))


def _replaced(text: Column, spans: Column, names: Column) -> Column:
    """``text`` with every span replaced by the name of its kind."""
    def cover(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        put = F.concat(acc["out"], kept, F.get(names, s["kind"]))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], put).otherwise(acc["out"]).alias("out"))

    rest = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, rest, cover, lambda acc: F.concat(acc["out"], F.substring(
        text, acc["at"] + 1, F.char_length(text))))


def _entities(base: Column) -> Column:
    """Hashes of the values found and of the groups they belong to."""
    def group(s: Column) -> Column:
        return (F.when(s["kind"] == 0, F.lower(F.substring_index(s["value"], "@", -1)))
                .when(s["kind"] == 1, F.substring_index(s["value"], ".", 3))
                .when(s["kind"] == 2, F.substring(_digits(s["value"]), 1, 6))
                .otherwise(F.substring(_digits(s["value"]), 1, 4)))

    return F.array_distinct(F.flatten(F.transform(base, lambda s: F.array(
        F.xxhash64(s["kind"], s["value"]), F.xxhash64(s["kind"], F.lit("group"), group(s))))))


def disclosing_words(found: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """(word) in lower case: all words that reveal an entity.

    ``found`` has, per document, text_key, entities and words (each once).
    """
    lower = F.explode(F.array_distinct(F.transform("words", F.lower))).alias("word")
    held = store(found.where(F.size("entities") > 0).groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("entities").alias("entities"), F.first("words").alias("words")), "held")
    each = held.select("copies", "words", F.explode("entities").alias("entity"))
    recurring = (each.groupBy("entity").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("with_entity"))
                 .where(F.col("texts") >= support).select("entity", "with_entity"))
    everything = float(max(1, found.count()))
    information = F.log(F.lit(everything) / F.col("with_entity"))
    # By chance, all n texts with a word have the entity with probability
    # exp(-n * information); that must be rarer than one in N^2.
    pairs = (each.join(recurring, "entity").select("entity", "with_entity", "copies", lower)
             .groupBy("entity", "with_entity", "word").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("both"))
             .where((F.col("texts") >= support) & (F.col("texts") * information >= 2 * F.log(F.lit(everything)))))
    counts = found.select(lower).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    shared = F.log(F.lit(everything) * F.col("both") / (F.col("with_entity") * F.col("with_word")))
    return (pairs.join(counts, "word").where((information > 0) & (shared >= disclosure * information))
            .select("word").distinct())


def _same_row(text_key: Column) -> Column:
    """Rows agree with (_id, _key); a missing doc_id is an id like any other."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key == F.col("_key"))


def find_private_data(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_key (a hash of the
    text), base (spans by pattern) and terms (start, end of disclosing words).

    NULL texts count as empty and have no spans.  Repeated rows each get
    their spans; a text copied many times counts once as support.
    """
    plain = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("text_key", F.xxhash64("text")))
    marked = plain.withColumn("base", base_spans(F.col("text")))
    blanks = F.array(*[F.lit(" ") for _ in KINDS])
    outside = F.when(F.size("base") > 0, _replaced(F.col("text"), F.col("base"), blanks)).otherwise(F.col("text"))
    found = store(marked.select("doc_id", "text_key", "base", _entities(F.col("base")).alias("entities"), F.array_distinct(
        F.regexp_extract_all(outside, F.lit(WORD), F.lit(0))).alias("words")), "findings")
    telling = store(disclosing_words(found, disclosure, support), "telling")
    # The telling words of each document as it writes them, then their places.
    own = (found.select("doc_id", "text_key", F.explode("words").alias("written"))
           .join(telling, F.lower("written") == F.col("word"), "left_semi")
           .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
           .agg(F.array_join(F.collect_set("written"), "|").alias("written")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.col("written"), F.lit(r")(?![\p{L}\p{M}])"))
    terms = (plain.join(own, _same_row(F.col("text_key"))).dropDuplicates(["_id", "_key"])
             .select("_id", "_key", matches(F.col("text"), pattern).alias("terms")))
    free = F.filter("terms", lambda t: ~F.exists("base", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    places = F.transform(free, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return (found.join(terms, _same_row(F.col("text_key")), "left")
            .select("doc_id", "text_key", "base",
                    F.coalesce(places, F.array().cast("array<struct<start:int,end:int>>")).alias("terms")))


def _all_spans(base: Column, terms: Column) -> Column:
    extra = F.transform(terms, lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("kind"),
                                                  t["end"].alias("end"), F.lit("").alias("value")))
    return F.array_sort(F.concat(base, extra))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``docs`` with personal data replaced by [EMAIL], [IP], [CARD] or [PHONE]
    and disclosing words by [TERM]; n_chars, if there, follows the new text.
    NULL texts stay NULL."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in (*KINDS, TERM)])
    found = (find_private_data(docs, disclosure, support).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), _all_spans(F.col("base"), F.col("terms")).alias("_spans"))
        .where(F.size("_spans") > 0).dropDuplicates(["_id", "_key"]))

    clean = _replaced(F.col("text"), F.col("_spans"), names)
    out = (docs.join(found, _same_row(F.xxhash64("text")), "left")
           .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing words in every document, as positions."""
    found = find_private_data(read_table(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(_all_spans(F.col("base"), F.col("terms"))).alias("spans"))
