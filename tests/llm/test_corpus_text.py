"""Text operators on small made-up documents, against plain Python."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm import (fingerprints, mixing, near_duplicates, packing, private_data, quality, section_tokens,
                          sharding, shingles, token_ids, toxicity)

SCHEMA = "doc_id long, text string, source string, kept string, label int, size int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "don't 'RE're x9 12kg", "é x　y ß½ 中文 🙂!!",
             "a<|endoftext|>b c", "again and again " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, a chain of edits, exact copies, odd rows; other
    columns carry names that the operators also use."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    texts = list(ODD_TEXTS)
    base = [word() for _ in range(200)]
    for i in range(30):
        texts.append(" ".join(base[: 170 + i]))
    for _ in range(20):
        edited = list(base)
        edited[rnd.randrange(200)] = word()
        texts.append(" ".join(edited).upper())
    texts += [" ".join(word() for _ in range(60)) for _ in range(40)] + texts[-3:] + ["Two words", "two  WORDS"]
    rows = [(i * 3, t, rnd.choice(["a", "b", None]), "x", 7, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(texts, percent=85):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("node_limit", [1000, 8])
def test_near_duplicates_equal_all_pairs(docs, none, node_limit):
    got = near_duplicates.near_duplicate_groups(docs, node_limit=node_limit).collect()
    want = _groups({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(want)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_missed_pairs_are_rare():
    assert near_duplicates.recall(0.85) > 0.9999
    assert near_duplicates.recall(0.85, near_duplicates.LAST_DEPTH) > 0.999


def test_few_sampled_pairs_never_meet():
    rng = np.random.default_rng(3)
    pairs = 10_000
    drawn = rng.integers(0, 2 ** 63, (pairs, 50), dtype=np.uint64)
    # 40 of 50 in common: similarity 0.8.
    left, right = (near_duplicates._paths(list(drawn[:, cut])) for cut in (slice(0, 45), slice(5, 50)))
    assert (left[:, :, -1] != right[:, :, -1]).all(axis=1).mean() < 0.002


def test_pipeline_drops_copies_from_80_percent(spark):
    words = [f"w{i}" for i in range(104)]
    # 90 of 110 shingles in common.
    rows = [(0, " ".join(words)), (1, " ".join(words[:94] + [f"x{i}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_pipeline_keeps_texts_that_share_a_doc_id(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "quite another"), (None, "no id"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str) == sorted(set(rows), key=str)


def test_packing_round_trip(docs, none):
    rows = packing.pack_documents(docs, TOKENIZER, capacity=64, with_ids=True).collect()
    tokenizer, texts = Tokenizer.from_file(TOKENIZER), {r.doc_id: r.text for r in docs.collect()}
    for doc in texts:
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        ids = [i for r in own for i in r.ids]
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert all(r.length == 64 for r in own[:-1]) and [r.start for r in own] == [64 * k for k in range(len(own))]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def _fewest(lengths, capacity):
    """Least number of bins by trying all placements."""
    best = [len(lengths)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[i] <= capacity:
                place(i + 1, [*bins[:k], bins[k] + lengths[i], *bins[k + 1:]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best[0]


def test_bin_completion_finds_the_fewest_bins():
    rnd = random.Random(2)
    for _ in range(60):
        lengths = sorted((rnd.randint(1, 20) for _ in range(rnd.randint(0, 9))), reverse=True)
        bins = packing.bin_completion(lengths, 20)
        assert sorted(n for b in bins for n in b) == sorted(lengths) and all(sum(b) <= 20 for b in bins)
        assert len(bins) == _fewest(lengths, 20)


def test_private_data_by_pattern(spark, none):
    # Made-up addresses and numbers.
    cases = {"mail a.b@x.org, c@d": "email:5:14", "ip 10.0.0.255 999.1.1.1.2": "ip:3:13",
             "é 4111 1111-11111111, 4111111111111112": "card:2:20",
             "4111111111111111 4111111111111111": "", "+1 (555) 010-9999 +12": "phone:0:17",
             "x@y.z_d@e.fg": "email:0:5,email:5:12", "": "", "1" * 9000: ""}
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = df.select("doc_id", private_data.spans_text(private_data.base_spans(F.col("text")))).collect()
    assert [r[1] for r in sorted(got)] == list(cases.values())
    assert private_data.find_private_data(none).count() == 0


def test_words_that_disclose_a_value_go_with_it(spark):
    # A made-up name that occurs only beside one made-up address.
    rows = [(i, f"note {i} from Quorvane at q@host.example about things") for i in range(5)]
    rows += [(i, f"note {i} about other things from somebody at home") for i in range(5, 60)] + [(60, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    out = {r.doc_id: r for r in private_data.sanitise(docs).collect()}
    assert out[0].text == "note 0 from [TERM] at [EMAIL] about things" and out[0].n_chars == len(out[0].text)
    assert all(out[i].text == rows[i][1] for i in range(5, 61))


def test_words_that_disclose_a_domain_go_wherever_they_stand(spark):
    # Made-up names beside made-up addresses that never recur, and one far from any.
    rows = [(i, f"Quorvane and Bex wrote {'so much ' * 40}to a{i}@host.example") for i in range(6)]
    rows += [(i, "somebody and others wrote so much to nobody") for i in range(6, 90)] + [(90, "so much, QUORVANE")]
    out = {r.doc_id: r.text for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0] == f"[TERM] and [TERM] wrote {'so much ' * 40}to [EMAIL]"
    assert out[90] == "so much, [TERM]" and all(out[i] == rows[i][1] for i in range(6, 90))


def test_rows_without_doc_id_are_cleaned(spark):
    # Made-up addresses and a made-up name that occurs only beside one of them.
    rows = [(None, f"note {i} from Quorvane at q@host.example") for i in range(5)] + [(None, "mail r@host.example")]
    rows += [(i, f"note {i} from somebody at home with mail") for i in range(60)]
    out = [r.text for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    want = [f"note {i} from [TERM] at [EMAIL]" for i in range(5)] + ["mail [EMAIL]"] + [r[1] for r in rows[6:]]
    assert sorted(out) == sorted(want)


def test_section_counts_add_up(docs, none):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    cuts = F.array(F.lit(3), F.lit(None), F.lit(-1), F.lit(11), F.lit(10 ** 6))
    for starts in (None, cuts):
        got = section_tokens.section_token_counts(docs, TOKENIZER, starts).groupBy("doc_id").agg(F.sum("n_tokens")).collect()
        assert dict(map(tuple, got)) == {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
                                         for r in docs.collect()}
    assert section_tokens.section_token_counts(none, TOKENIZER).count() == 0


def test_texts_fill_their_buffers():
    texts = pa.array(["tokenising"] * 100)
    sizes = [len(begins) - 1 for _, begins in shingles.text_buffers(texts, 100)]
    assert sizes == [10] * 10


def test_token_ends_come_with_the_ids():
    # Made-up words, of which some tokens end inside a character.
    words = ["tokenisation", "enlichßen", "ciónescoó", "Éàüßßŷž", "日本語x", "...?!", "7"]
    encoder, tokenizer = token_ids.TokenEncoder(TOKENIZER, spans=True), Tokenizer.from_file(TOKENIZER)
    for word in words:
        found = tokenizer.encode(word, add_special_tokens=False)
        assert encoder._piece(word) == (found.ids, [len(word[:end].encode()) for _, end in found.offsets])


def test_crossing_tokens_go_where_most_of_them_lies():
    opens, ends = np.array([0, 2, 6, 8]), np.array([2, 6, 8, 15])
    assert section_tokens.attribute(opens, ends, np.array([0, 3, 7, 9])).tolist() == [0, 1, 1, 3]


def test_shards_are_even_and_stable(docs, none):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    assert max(map(table.count, range(10))) - min(map(table.count, range(10))) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a == b for a, b in zip(table, fewer)) > 0.8 * 1009
    placed = sharding.place_documents(docs, names, 1009).collect()
    assert len(placed) == docs.count() and all(r.shard == table[r.slot] for r in placed)
    assert sharding.place_documents(none, names).count() == 0


def test_mixing_meets_targets(docs, none):
    got = mixing.mixing_amounts(docs).collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.size for r in got} == sizes and all(0 <= r.taken <= 3 * r.size for r in got)
    for size, target in {(r.source_size, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if r.source_size == size) - target) <= 3 and target <= 3 * size
    assert sorted(got) == sorted(mixing.mixing_amounts(docs).collect())
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mixing_amounts(none).count() == 0


def test_every_stretch_of_the_mix_is_close_to_the_targets(spark):
    rows = [(i, "word " * (20 + i % 50), "abc"[i % 3]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixing_amounts(docs).collect()
    mix = sorted((p.slot, p.offset, p.n_words, r.doc_id, p.first_word) for r in got for p in r.places)
    assert all(a[0] < b[0] or a[1] + a[2] == b[1] for a, b in zip(mix, mix[1:]))
    assert all(sum(p.n_words for p in r.places) == r.taken for r in got)
    order = [r.doc_id for r in mixing.mix_documents(docs).collect()]
    for sources in ([s for m in mix for s in [rows[m[3]][2]] * m[2]], [s for i in order for s in [rows[i][2]] * rows[i][1].count("w")]):
        for k in range(4):
            part = sources[k * len(sources) // 4: (k + 1) * len(sources) // 4]
            assert [part.count(s) / len(part) for s in "abc"] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.05)


def test_small_sources_stay_in_the_mix(spark):
    rows = [(0, "few words here", "tiny"), (1, "word " * 3_000_000, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.taken for r in mixing.mixing_amounts(docs).collect()} == {0: 9, 1: 2_999_994}
    assert sorted(r.doc_id for r in mixing.mix_documents(docs).collect()) == [0, 0, 0, 1]


def test_equal_rows_each_stay_in_the_mix(spark):
    rows = [(1, "two words", "a")] * 3 + [(None, None, None)] * 2 + [(2, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, mixing.mix_documents(docs).collect()), key=str) == sorted(rows, key=str)


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5: a gives 30, c nothing; b and NULL share 970 as 2 to 5.
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 7, "c": 0, None: 970 * 5 / 7})


def test_fingerprints(docs, spark):
    kept = fingerprints.kept_hashes(F.col("text"))
    rows = {r.doc_id: (r.text, r.k) for r in docs.select("doc_id", "text", kept.alias("k")).collect()}
    every = {r.doc_id: set(r.k) for r in docs.select("doc_id", fingerprints.kept_hashes(F.col("text"), 1).alias("k")).collect()}
    for doc, (text, hashes) in rows.items():
        assert bool(hashes) == bool((text or "").strip()) and hashes == sorted(set(hashes))
        low = {h for h in every[doc] if h < 2 ** 32 // fingerprints.SCALE}
        assert set(hashes) == (low or set(sorted(every[doc])[:1]))
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4, 5], [])], "a array<long>, b array<long>, c array<long>")
    got = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
                      fingerprints.likeness(F.col("c"), F.col("c")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert tuple(got) == (0.4, pytest.approx(2 / 3), 1.0, 0.0)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    draw = lambda: np.unique((rng.random(rng.integers(0, 9)) ** 2 * 60).astype(np.uint64), return_counts=True)
    found = [draw() for _ in range(600)]
    found += found[:200]  # ties
    ids, labels = rng.permutation(800) * 2, rng.integers(0, 2, 800)
    index = toxicity.ExampleIndex(ids, labels.astype(float), found)
    n, held = len(ids), np.zeros((800, 61))
    for row, (terms, count) in zip(held, found):
        row[terms.astype(int)] = 1 + np.log(count)
    weight = toxicity.term_weights((held > 0).sum(0), (held[labels == 1] > 0).sum(0), n, labels.sum())
    unit = lambda v: v / np.maximum(np.sqrt((v ** 2).sum(-1, keepdims=True)), 1e-300)
    vectors = unit(held * weight)
    for terms, count in [draw() for _ in range(60)] + found[:60] + [(np.array([3, 60], np.uint64), np.array([1, 2]))]:
        query = np.zeros(61)
        query[terms.astype(int)] = 1 + np.log(count)
        cosine = (vectors @ unit(query * weight)).round(6)
        best = [i for i in np.lexsort((ids, -cosine)) if cosine[i] > 0][:15]
        rows, scores = next(index.nearest([index.weigh(terms, count)], 15))
        assert np.allclose(scores, cosine[best], atol=2e-6)
        clear = cosine[best] > (cosine[best][-1] + 1e-5 if best else 0)
        assert set(index.ids[rows][clear]) == set(ids[best][clear])
        tied = np.flatnonzero(np.diff(scores) == 0)
        assert (index.ids[rows][tied] < index.ids[rows][tied + 1]).all()


def test_labels_are_learnt(spark, none):
    # Made-up texts; "grobnik" stands for an insult, rows of bars for debris.
    rnd = random.Random(8)
    prose = lambda: " ".join(rnd.choice(["stone", "river", "walks", "green", "under", "morning"]) for _ in range(80))
    rows = []
    for i in range(400):
        text = prose()
        rows.append((i, text + " grobnik." * (i % 4 == 0) + " | x | y" * 60 * (i % 5 == 0), int(i % 4 == 0), int(i % 5 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = table.select("doc_id", "text"), table.drop("text").where("doc_id < 300")
    model = toxicity.fit_toxicity(docs, labels)
    good = quality.fit_quality(docs, labels)
    scored = toxicity.score_toxicity(docs, model).withColumnRenamed("score", "bad").join(quality.score_quality(docs, good), "doc_id")
    for r in scored.join(table, "doc_id").where("doc_id >= 300").collect():
        assert (r.bad >= 0.5, r.score >= 0.5) == (r.toxic == 1, r.quality == 1)
    # Rows without a doc_id are judged like others, and other columns pass through.
    unnamed = table.where("doc_id >= 300").withColumn("doc_id", F.lit(None).cast("long")).withColumn("score", F.lit("x"))
    left = toxicity.without_toxic(unnamed, model)
    assert left.columns == unnamed.columns and sorted(left.collect(), key=str) == sorted(unnamed.where("toxic = 0").collect(), key=str)
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for df in (toxicity.score_toxicity(odd, model), quality.score_quality(odd, good)):
        assert all(0 <= r.score <= 1 for r in df.collect()) and df.count() == len(ODD_TEXTS)
    unlearnt = quality.fit_quality(none, labels)
    assert [r.score for r in quality.score_quality(docs.limit(2), unlearnt).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(none, model).count() == quality.score_quality(none, good).count() == 0
    assert toxicity.fit_toxicity(docs, labels.where("false")).score([np.zeros(0, np.uint64)])[0][0] == 0
