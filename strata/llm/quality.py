"""Quality rules as a cascade that stops at a document's first failure.

What the cascade costs depends on the order of its rules: a cheap rule that rejects much
should come first. The rules are tried on a sample, and then ordered by the share they
reject for each second they take. The verdict is the same in any order: a document stays
if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name
from strata.llm.words import Texts, groups, mixed

Rule = Callable[[Texts], np.ndarray]

#: Characters that prose seldom has.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), range(ord("a"), ord("z") + 1))
_DIGIT = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))


def symbols(texts: Texts) -> np.ndarray:
    """More than one symbol for every ten words: debris of tables, menus and markup."""
    return 10 * texts.per_text(SYMBOLS[texts.data]) > texts.n_words


def shouting(texts: Texts) -> np.ndarray:
    """More capital letters than small ones."""
    return texts.per_text(_UPPER[texts.data]) > texts.per_text(_LOWER[texts.data]) + texts.per_text(texts.data >= 0xC0)


def figures(texts: Texts) -> np.ndarray:
    """Digits make more than half of the bytes in words."""
    return 2 * texts.per_text(_DIGIT[texts.data]) > texts.per_text(texts.in_word)


def word_length(texts: Texts) -> np.ndarray:
    """Words of fewer than 2 or more than 20 characters on average."""
    chars = texts.per_text(texts.in_word & (texts.data & 0xC0 != 0x80))
    return (chars < 2 * texts.n_words) | (chars > 20 * texts.n_words)


def same_words(texts: Texts) -> np.ndarray:
    """At least every fifth word repeats the word before it."""
    words, owner = texts.word_hashes, texts.owner
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=texts.n)
    return (5 * again >= texts.n_words) & (again > 0)


RULES: dict[str, Rule] = {f.__name__: f for f in (symbols, shouting, figures, word_length, same_words)}


def _again(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows repeat an earlier row's owner and key, and which share theirs with any."""
    keys = mixed(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """What every document is measured by, rejected or not."""
    owner, lines = texts.lines
    first, windows = texts.windows(5)
    repeated = first[_again(texts.owner[first], windows)[1]]
    edges = np.zeros(len(texts.owner) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + 5] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    return {
        "n_words": texts.n_words,
        "word_chars": texts.per_text(texts.in_word & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(owner[_again(owner, lines)[0]], minlength=texts.n),
        "n_repeat_words": np.bincount(texts.owner[covered], minlength=texts.n),
    }


def fails_base(found: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or more than a fifth of the words in repeated passages."""
    return (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])


def order_rules(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] | None = None, sample: int = 200) -> list[str]:
    """The names of ``rules`` by rejections per second, most first, as measured on ``sample``
    documents, of which the first 100,000 characters count. This settles the order only."""
    rules = RULES if rules is None else rules
    texts = [r[0] for r in docs.select(F.substring(text_col, 1, 100_000)).head(sample)]
    gain = {}
    for name, rule in rules.items():
        tried, began = Texts(pa.array(texts, pa.string())), time.perf_counter()
        gain[name] = int(rule(tried).sum()) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def judge(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] | None = None, with_text: bool = False) -> DataFrame:
    """``docs`` with the measures (long), ``base_failed`` and ``kept``, and without the text
    unless ``with_text``.

    Words stand between blank, tab, LF, VT, FF and CR. n_symbols counts ``#*$%&|<>``;
    n_dup_lines the lines with a word that equal an earlier line of the text;
    n_repeat_words the words in runs of five that the text has twice or more. A null or
    empty text has no words and fails. Columns of the same names are replaced.
    """
    rules = RULES if rules is None else rules
    order = order_rules(docs, text_col, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = free_name(docs, "judged_text")
    rest = docs.withColumn(text, F.col(text_col)).drop(*([] if with_text else [text_col]), *names, "base_failed", "kept")
    schema = rest.drop(text).schema

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            kept_columns = [i for i in range(batch.num_columns) if i != at]
            for first, part in groups(batch.column(at)):
                texts = Texts(part)
                found = measures(texts)
                failed = fails_base(found)
                alive = np.flatnonzero(~failed)
                for name in order:  # each rule sees only what the ones before have left
                    left = texts if len(alive) == texts.n else texts.take(alive)
                    rejected = rules[name](left) if len(alive) else np.zeros(0, bool)
                    alive = alive[~rejected]
                kept = np.zeros(texts.n, bool)
                kept[alive] = True
                rows = batch.slice(first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in kept_columns), *(pa.array(found[x], pa.int64()) for x in names), pa.array(failed), pa.array(kept)],
                    [*(rows.schema.names[i] for i in kept_columns), *names, "base_failed", "kept"])

    for name in names:
        schema = schema.add(name, "long")
    return rest.mapInArrow(judged, schema.add("base_failed", "boolean").add("kept", "boolean"))
