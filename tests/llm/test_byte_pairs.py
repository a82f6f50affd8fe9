"""Byte-level BPE against the tiktoken library."""

import os
import random

import pytest
import tiktoken

from feedlens.llm import byte_pairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(VOCABULARY), special_tokens={})


def test_any_text_encodes_as_the_library_does(encoding, monkeypatch):
    rnd = random.Random(3)
    characters = "ab st' \n\t\r\x1c\x1f\x85\xa0　éé1²!.-ß中\U0001f642‍\x00dremvl"
    known = byte_pairs.PieceIds(byte_pairs.read_ranks(VOCABULARY))
    texts = ["".join(rnd.choice(characters) for _ in range(rnd.randint(0, 20))) for _ in range(5000)]
    # Pieces without a break, where repeats make many equal pairs overlap.
    texts += ["a" * n for n in range(40)] + ["ab" * 999 + "a" * 777, "x<|endoftext|>y", "".join(rnd.choices("ab", k=5000))]
    for size in (1_000_000, 300):
        monkeypatch.setattr(byte_pairs, "PART_CHARS", size)
        monkeypatch.setattr(byte_pairs.text_parts, "__defaults__", (size,))
        assert [ids.tolist() for ids in byte_pairs.encode_texts(texts, known)] == encoding.encode_ordinary_batch(texts)


def test_parts_of_a_long_text_split_as_the_whole(encoding):
    text = "one  two\n three, don't " * 50 + "x" * 90 + " \n end "
    parts = list(byte_pairs.text_parts(text, 20))
    assert len(parts) > 10 and "".join(parts) == text
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_queue_gives_the_lowest_rank_from_left_to_right():
    queue = byte_pairs.RankQueue(70_000)
    for rank, position in [(69_999, 1), (5, 9), (64, 2), (5, 3), (4096, 0)]:
        queue.push(rank, position)
    assert [queue.pop() for _ in range(5)] == [(5, [3, 9]), (64, [2]), (4096, [0]), (69_999, [1]), None]


def test_documents_come_back_from_their_ids(spark, encoding):
    texts = [None, "", " ", "Plain words, 12 of them.", "Plain words, 12 of them.", "é\U0001f642 " * 3000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, VOCABULARY), VOCABULARY).collect()
    assert sorted((r.doc_id, r.ids, bytes(r.data)) for r in got) == sorted(
        (i // 2, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert byte_pairs.encode_documents(docs.where("false"), VOCABULARY).count() == 0
