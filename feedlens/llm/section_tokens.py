"""Token counts of the sections of a document, from one encoding of the whole.

Sections encoded apart would not add up to the document.  Here every text is
encoded once, the span of each token is matched with the sections it touches,
and a token that crosses a boundary counts for the section that holds most of
its bytes, the earlier one if they are even.  The counts of a document's
sections so add up to its token count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shingles import text_buffers
from feedlens.llm.token_ids import TokenEncoder
from feedlens.sources.tables import read_table


def attribute(opens: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Section of each token: where most of opens:ends lies, the earlier of two
    equals.  ``starts`` are the sections' sorted first bytes, from 0."""
    first = np.searchsorted(starts, opens, "right") - 1
    last = np.maximum(first, np.searchsorted(starts, ends, "left") - 1)
    out = first.copy()
    for i in np.flatnonzero(last > first):
        edges = np.concatenate(([opens[i]], starts[first[i] + 1: last[i] + 1], [ends[i]]))
        out[i] = first[i] + np.argmax(np.diff(edges))
    return out


def section_token_counts(docs: DataFrame, tokenizer: str, starts: Column | None = None) -> DataFrame:
    """(doc_id, section, first_char, n_tokens) of every section of every text.

    ``starts`` gives the code points at which sections begin (0 is added, and
    places outside the text are ignored); without it, lines are the sections.
    NULL and empty texts are one section of no tokens.  Repeated rows are
    counted each on their own; an empty table gives no row.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer, spans=True)
        for batch in batches:
            done = 0
            for data, begins in text_buffers(batch.column(1)):
                given = batch.column(2).slice(done, len(begins) - 1).to_pylist()
                rows = []
                for k, (opens, ends) in enumerate(encoder.token_ends(data, begins)):
                    text = data[begins[k]: begins[k + 1] - 1]
                    chars = np.flatnonzero((text & 0xC0) != 0x80)
                    if given[k] is None:
                        first = np.flatnonzero(text == 10) + 1
                        first = np.unique(np.concatenate(([0], first[first < len(text)])))
                        places = np.searchsorted(chars, first)
                    else:
                        places = np.unique([0, *(p for p in given[k] if p is not None and 0 < p < len(chars))]).astype(int)
                        first = chars[places] if len(chars) else places
                    rows.append((places, np.bincount(attribute(opens, ends, first), minlength=len(first))))
                sizes = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(rows)).take(pa.array(np.repeat(np.arange(len(rows)), sizes))),
                     pa.array(np.concatenate([np.arange(n) for n in sizes]), pa.int32()),
                     pa.array(np.concatenate([r[0] for r in rows]), pa.int64()),
                     pa.array(np.concatenate([r[1] for r in rows]), pa.int64())],
                    names=["doc_id", "section", "first_char", "n_tokens"])
                done += len(rows)

    given = F.lit(None) if starts is None else starts
    return (docs.select(F.col("doc_id").cast("long"), "text", given.cast("array<int>").alias("starts"))
            .mapInArrow(count, "doc_id long, section int, first_char long, n_tokens long"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every line of every document, by the word-BPE vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return section_token_counts(read_table(spark, data_dir, "documents"), tokenizer)
