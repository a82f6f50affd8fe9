"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every 5-word shingle whose hash lies below a fixed
fraction of the hash range.  Whether a shingle is kept does not depend on the
rest of the text, so the fingerprint of a collection is the union of its
members', and the share of a short text contained in a very long one can be
estimated from the two fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.text_columns import bound, words

WORDS_PER_SHINGLE = 5
# One shingle hash in SCALE is kept.
SCALE = 8


def kept_hashes(text: Column, scale: int = SCALE) -> Column:
    """The sorted distinct hashes (0 to 2^32 / scale) that a text keeps.

    Words compare without case.  A text of fewer than five words is one
    shingle.  The smallest hash is always kept, so every text with a word has
    a fingerprint; NULL and blank texts keep nothing.
    """
    lowest = -2 ** 31

    def shingles(w: Column) -> Column:
        runs = F.sequence(F.lit(0), F.size(w) - WORDS_PER_SHINGLE)
        hashed = F.transform(runs, lambda i: F.hash(*[F.get(w, i + k) for k in range(WORDS_PER_SHINGLE)]))
        return (F.when(F.size(w) == 0, F.array().cast("array<int>"))
                .when(F.size(w) < WORDS_PER_SHINGLE, F.array(F.hash(w))).otherwise(hashed))

    def keep(h: Column) -> Column:
        low = F.filter(h, lambda x: x < lowest + 2 ** 32 // scale)
        return bound(low, lambda few: F.when((F.size(few) == 0) & (F.size(h) > 0), F.array(F.array_min(h))).otherwise(few))

    kept = bound(bound(words(F.lower(text)), shingles), keep)
    return F.array_sort(F.array_distinct(F.transform(kept, lambda x: x.cast("long") - lowest)))


def as_text(hashes: Column) -> Column:
    """A fingerprint in hexadecimal, eight digits a hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def _common(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1; two empty ones are alike."""
    union = F.size(a) + F.size(b) - _common(a, b)
    return F.when(union == 0, F.lit(1.0)).otherwise(_common(a, b) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(_common(a, b) / F.size(a))
