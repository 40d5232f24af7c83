"""SentencePiece BPE encoding in numpy, many words at once.

The words of a group of texts lie end to end in flat arrays of symbols. Each round finds
the best pair of every word, merges it in all words together, and closes the gaps, until
no word has a pair left. Equal words are encoded once for the group.

The sentencepiece library reads the model, normalises the texts and turns ids back into
text; the merging is done here and gives the same ids as the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.llm.columns import free_name
from strata.llm.words import groups, mixed

_NONE = np.int32(2**31 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 0x2581


class _Pairs:
    """Looks up what a pair of pieces merges into. Pairs whose slot is taken go to the
    next of a few tables, so a lookup is a handful of array reads."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            salt = np.uint64(len(self.tables) + 1)
            slots = np.full(2**20, np.uint64(2**64 - 1)), np.full(2**20, _NONE)
            at = mixed(keys * _STEP + salt) >> np.uint64(44)
            slots[0][at], slots[1][at] = keys, values
            left = slots[0][at] != keys
            keys, values = keys[left], values[left]
            self.tables.append((salt, *slots))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        found = np.full(len(keys), _NONE)
        for salt, held, values in self.tables:
            at = mixed(keys * _STEP + salt) >> np.uint64(44)
            hit = held[at] == keys
            found[hit] = values[at[hit]]
        return found


class BpeModel:
    """A SentencePiece model of the BPE kind. Pieces are numbered by rank (best score
    first); a character without a piece has the number ``known`` plus its code point."""

    def __init__(self, path: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(sp.get_piece_size())
        if any(sp.is_unused(i) for i in every):
            raise ValueError("models with unused pieces are not supported")
        normal = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.ids = np.array(sorted(normal, key=lambda i: -sp.get_score(i)), np.int64)
        pieces = [sp.id_to_piece(int(i)) for i in self.ids]
        score = np.array([sp.get_score(int(i)) for i in self.ids])
        # Pieces of one score have one rank: the leftmost pair then goes first.
        self.rank = np.concatenate([[0], np.cumsum(score[1:] != score[:-1])]).astype(np.int32)
        self.known = len(pieces)
        number = {piece: i for i, piece in enumerate(pieces)}
        self.chars = np.arange(0x110000, dtype=np.int64) + self.known
        for piece, i in number.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.fallback = sp.is_byte(int(self.bytes[0]))
        # A pair may also have a character that is no piece: it can still be part of one.
        part = lambda text: number.get(text, self.known + ord(text) if len(text) == 1 else None)
        pairs = [(part(p[:k]), part(p[k:]), i) for i, p in enumerate(pieces) for k in range(1, len(p))]
        pairs = np.array([x for x in pairs if None not in x], np.int64).reshape(-1, 3)
        self.pairs = _Pairs((pairs[:, 0] << 32 | pairs[:, 1]).astype(np.uint64), pairs[:, 2].astype(np.int32))
        # After merging such a piece, a pair with a neighbour can outrank the pairs that were equal to it.
        self.leads_on = np.zeros(self.known, bool)
        for side in (0, 1):
            own = pairs[pairs[:, side] < self.known]
            self.leads_on[own[self.rank[own[:, 2]] <= self.rank[own[:, side]], side]] = True
        self.cut_words = not any(re.search("[^▁]▁", p) for p in pieces)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words (flat symbols, first symbol of each word), and again the
        first piece of each word."""
        n_words = len(starts)
        word = np.repeat(np.arange(n_words), np.diff(np.append(starts, len(symbols))))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pair = self._pairs_of(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            ranks = np.where(pair == _NONE, _NONE, self.rank[np.minimum(pair, self.known - 1)])
            best = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            if (best == _NONE).any():
                over = np.repeat(best == _NONE, lengths)
                done.append((word[over], symbols[over]))
                symbols, word, pair, ranks = symbols[~over], word[~over], pair[~over], ranks[~over]
                lengths, best = lengths[best != _NONE], best[best != _NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, lengths))
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            # The leftmost of a word, and those as good that do not touch one merged before.
            run = np.concatenate([[True], at[1:] != at[:-1] + 1])
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            alone = self.leads_on[pair[at]]
            stop = np.zeros(n_words, bool)
            stop[word[at[alone]]] = True
            at = at[first | (place % 2 == 0) & ~stop[word[at]]]
            symbols[at] = pair[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            moved = (np.cumsum(stay) - 1)[at]
            symbols, word, pair = symbols[stay], word[stay], pair[stay]
            near = np.zeros(len(symbols), bool)
            near[moved] = near[np.maximum(moved - 1, 0)] = True
            new = np.flatnonzero(near)
            pair[new] = self._pairs_of(symbols, word, new)
        word = np.concatenate([w for w, _ in done]) if done else word
        symbols = np.concatenate([s for _, s in done]) if done else symbols
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(n_words))

    def _pairs_of(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        found = np.full(len(at), _NONE)
        inside = at < len(symbols) - 1
        inside[inside] = word[at[inside]] == word[at[inside] + 1]
        found[inside] = self.pairs.find(symbols[at[inside]], symbols[at[inside] + 1])
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin and end."""
        texts = self.library.normalize(texts) if texts else []
        code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        edges = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        if not len(code):
            return np.zeros(0, np.int64), edges
        new = np.zeros(len(code) + 1, bool)
        new[edges] = True
        if self.cut_words:
            new[1:-1] |= (code[1:] == _SPACE) & (code[:-1] != _SPACE)
        starts = np.flatnonzero(new[:-1])
        lengths = np.diff(np.append(starts, len(code)))
        # One representative of equal words, by a 64-bit hash of the code points and the length.
        place = np.arange(len(code)) - np.repeat(starts, lengths)
        keys = np.add.reduceat(mixed(code.astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1)) * _STEP), starts)
        _, chosen, which = np.unique(keys + lengths.astype(np.uint64), return_index=True, return_inverse=True)
        size = lengths[chosen]
        own = np.cumsum(size) - size
        symbols = self.chars[code[np.repeat(starts[chosen] - own, size) + np.arange(size.sum())]]
        symbols, own = self.merge(symbols, own)
        symbols, own = self._spelled(symbols, own)
        size = np.diff(np.append(own, len(symbols)))[which]
        ends = np.cumsum(size)
        ids = symbols[np.repeat(own[which] - ends + size, size) + np.arange(ends[-1])]
        first = np.concatenate([[0], ends])[np.searchsorted(starts, edges)]
        return ids, first

    def _spelled(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers -> ids; characters without a piece become the ids of their bytes."""
        odd = np.flatnonzero(symbols >= self.known)
        ids = self.ids[np.minimum(symbols, self.known - 1)]
        if not len(odd):
            return ids, starts
        if not self.fallback:
            ids[odd] = self.library.unk_id()
            return ids, starts
        spelled = [chr(c).encode() for c in (symbols[odd] - self.known).tolist()]
        size = np.ones(len(symbols), np.int64)
        size[odd] = [len(b) for b in spelled]
        out, where = np.repeat(ids, size), np.cumsum(size) - size
        out[np.repeat(symbols >= self.known, size)] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, where[np.minimum(starts, len(symbols) - 1)]


@lru_cache(maxsize=2)
def _model(name: str) -> BpeModel:
    return BpeModel(SparkFiles.get(name))


def send_model(spark: SparkSession, path: str) -> str:
    """Ships the model file with the session's jobs; returns the name tasks find it by."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids", bounds: bool = True) -> DataFrame:
    """``docs`` with the text replaced by ``ids_col`` (array of int), the SentencePiece ids
    of the whole text, with the ids of begin and end around them if ``bounds``.

    ``model`` is the path of a BPE model. Null counts as empty. A column named ``ids_col``
    is replaced. Texts go through in groups of a few MB, whatever their number.
    """
    name = send_model(docs.sparkSession, model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(name)
        around = [[model.library.bos_id()], [model.library.eos_id()]] if bounds else [[], []]
        for rows, part in _text_groups(batches, text):
            ids, edges = model.encode(pc.fill_null(part, "").to_pylist())
            if bounds:
                ids = np.insert(ids, np.column_stack([edges[:-1], edges[1:]]).reshape(-1), np.tile(np.concatenate(around), len(part)))
                edges = edges + 2 * np.arange(len(edges))
            yield _with(rows, text, pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32))), ids_col)

    docs, text = _text_last(docs, text_col, ids_col)
    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields[:-1], T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids_col`` replaced by ``text_col``, the text that the ids stand for.
    Null ids give an empty text."""
    name = send_model(docs.sparkSession, model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _model(name).library
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = batch.slice(first, 64)
                texts = library.decode([x or [] for x in rows.column(rows.num_columns - 1).to_pylist()])
                yield _with(rows, ids, pa.array(texts, pa.string()), text_col)

    docs, ids = _text_last(docs, ids_col, text_col)
    return docs.mapInArrow(decoded, T.StructType([*docs.schema.fields[:-1], T.StructField(text_col, T.StringType())]))


def _text_last(docs: DataFrame, column: str, replaced: str) -> tuple[DataFrame, str]:
    """``docs`` with ``column`` as its last one, under a free name, and without ``replaced``."""
    name = free_name(docs, "coded")
    return docs.select(*(docs[f"`{c}`"] for c in docs.columns if c.lower() not in (column.lower(), replaced.lower())), docs[f"`{column}`"].alias(name)), name


def _text_groups(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for first, part in groups(batch.column(batch.num_columns - 1)):
            yield batch.slice(first, len(part)), part


def _with(rows: pa.RecordBatch, old: str, column: pa.Array, name: str) -> pa.RecordBatch:
    names = [x for x in rows.schema.names if x != old]
    return pa.RecordBatch.from_arrays([*rows.columns[:-1], column], [*names, name])
