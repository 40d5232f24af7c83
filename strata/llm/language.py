"""The language of a text, from the order of its most frequent letter groups.

A profile lists the most frequent groups of one to three letters, word ends included,
the most frequent first. Texts of one language have much the same groups in much the same
places. The distance between a text and a language adds up how far each group of the text
is out of place in the language's profile; the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Places in a profile; a group that a profile lacks is this far out of place.
PLACES = 300
#: Letters taken at once, to bound the memory that a long text needs.
PIECE = 2**20
#: Distinct groups that a task adds up before it passes them on.
HELD = 2**20
_BITS = np.uint64(21)  # of a code point; three make a key


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)).astype(np.int64)


def letter_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The groups of one to three letters of a text, as sorted keys, and their counts.

    Case does not matter. Whatever stands between letters counts as one blank, which may
    begin or end a group, but does not stand alone or within it.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32)
    codes = np.concatenate([[32], codes, [32]])
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])].astype(np.uint64)
    found = []
    for begin in range(0, len(codes), PIECE):
        one = codes[begin : begin + PIECE + 2]
        letter, own = one != 32, min(PIECE, len(codes) - begin)
        two = (one[:-1] << _BITS) | one[1:]
        three = (two[:-1] << _BITS) | one[2:]
        keys, counts = np.unique(np.concatenate([one[:own][letter[:own]], two[:own], three[:own][letter[1:-1][:own]]]), return_counts=True)
        found.append((keys, counts))
    return found[0] if len(found) == 1 else _merged(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _places(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent keys, those that tie in the order of the keys."""
    if len(keys) > PLACES:
        enough = counts >= np.partition(counts, -PLACES)[-PLACES]
        keys, counts = keys[enough], counts[enough]
    return keys[np.argsort(-counts, kind="stable")][:PLACES]


class Profiles(NamedTuple):
    """The places of all groups (rows, by key) in the profiles of all languages (columns)."""

    languages: list[str]
    keys: np.ndarray
    places: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and how near it is: 1 for equal profiles, 0 for none in common."""
        own = _places(*letter_groups(text))
        if not len(own) or not self.languages:
            return "und", 0.0
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        there = np.where((self.keys[at] == own)[:, None], self.places[at], 2 * PLACES)
        out = np.minimum(np.abs(there - np.arange(len(own))[:, None]), PLACES).sum(0)
        best = int(out.argmin())
        return self.languages[best], float(1 - out[best] / (PLACES * len(own)))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """The profile of every language, from all texts that name theirs. Only the profiles
    (PLACES rows a language) come to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, counts = _merged(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "key", "n"])

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = letter_groups(text.as_py())
                size += len(part[0])
                held.setdefault(lang, []).append(part)
                if size > HELD:
                    held = {x: [_merged(*(np.concatenate(y) for y in zip(*parts, strict=True)))] for x, parts in held.items()}
                    size = sum(len(parts[0][0]) for parts in held.values())
                    if size > HELD / 2:
                        yield from rows()
                        held, size = {}, 0
        yield from rows()

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counts = known.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    found = counts.withColumn("place", place).where(F.col("place") <= PLACES).toPandas()
    languages, (keys, row) = sorted(found["lang"].unique()), np.unique(found["key"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    places = np.full((len(keys), len(languages)), 2 * PLACES, np.int32)
    places[row, found["lang"].map(languages.index).to_numpy(np.int64)] = found["place"] - 1
    return Profiles(languages, keys, places)


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred (string) and score (double, 0 to 1), in place of the text.

    Texts that are null or have no letters, and all texts if no language was learnt, are
    ``und`` with the score 0. Languages that tie are taken in the order of their names.
    Columns of these names are replaced. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(text.as_py()) for text in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             [*others, "lang_pred", "score"])

    docs = docs.select(*(f"`{c}`" for c in [*others, text_col]))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col)
    return docs.mapInArrow(name, f"{kept}, lang_pred string, score double" if kept else "lang_pred string, score double")
