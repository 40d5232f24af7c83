"""Near-duplicate documents by weighted MinHash sketches and exact checks.

A document is the set of its runs of five words, all of the same weight, as in the
similarity that decides about links. DartMinHash throws darts at the plane of (run, weight): where
they land and when they arrive follow from hashes, so equal regions of two documents are
hit by the same darts. Every dart belongs to one coordinate of the sketch, which keeps
its earliest. Two coordinates agree with the probability of the similarity.

Documents that agree on all coordinates of a band meet in a bucket. There, each one is
compared with the most central document only, so a bucket of thousands does not make
millions of pairs. Links that this leaves open are found by an exact filter: two sets as
similar as asked share one of their rarest runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import saved, stored
from strata.llm.components import components
from strata.llm.membership import hash_of, with_membership, without
from strata.llm.words import Texts, groups, mixed
from strata.operators.grouping import with_group_values

#: A pair of similarity 0.8 shares one of 20 bands of 4 with a probability of 0.99997.
BANDS, WIDTH = 20, 4
RUN = 5
#: Runs are counted in cells, one for each run within these bounds, to tell rare ones from frequent ones.
LEAST_CELLS, MOST_CELLS = 2**24, 2**26
#: Runs in more texts than these are frequent, more so with each.
LEVELS = (4, 32, 256)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def runs(texts: Texts, size: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of each distinct run of words, sorted by owner and hash. A
    text of fewer words than ``size`` is one run."""
    first, keys = texts.windows(size)
    owner = texts.owner[first]
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < size))
    if len(short):
        start, total = np.searchsorted(texts.owner, short), np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = k < texts.n_words[short]
            total[has] = total[has] * _STEP + texts.word_hashes[start[has] + k]
        owner, keys = np.concatenate([owner, short]), np.concatenate([keys, mixed(total)])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])])) if len(keys) else np.zeros(0, np.int64)
    return owner[new], keys[new], np.diff(np.append(new, len(keys)))


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def dart_sketch(owner: np.ndarray, keys: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """An (n, size) array of darts: the sketches of n weighted sets (owner, key, weight).

    Every unit of weight of an element is a cell, at which darts arrive at random times.
    A dart counts if it lands below the element's weight. A set of total weight W is
    hit by size * ln(size) + 2 * size darts on average until that number divided by W;
    sets with a coordinate still empty then wait twice as long. Empty sets keep zeros.
    """
    sketch = np.zeros((n, size), np.uint64)
    totals = np.bincount(owner, weights, minlength=n)
    until = np.where(totals > 0, size * (np.log(size) + 2) / np.maximum(totals, 1e-300), 0)
    wait = np.flatnonzero(totals > 0)
    while len(wait):
        pick = np.isin(owner, wait) if len(wait) < n else slice(None)
        cells = np.ceil(weights[pick]).astype(np.int64)
        who, top = np.repeat(owner[pick], cells), np.repeat(weights[pick], cells)
        level = np.arange(len(who)) - np.repeat(np.cumsum(cells) - cells, cells)
        state = mixed(np.repeat(keys[pick], cells) + level.astype(np.uint64) * _STEP)
        at, landed = np.zeros(len(who)), []
        while len(who):
            at = at - np.log(_uniform(state))
            soon = at < until[who]
            who, top, level, state, at = who[soon], top[soon], level[soon], state[soon], at[soon]
            dart = mixed(state + np.uint64(1))
            hit = level + _uniform(dart) < top
            landed.append((who[hit], dart[hit], at[hit]))
            state = mixed(state + np.uint64(2))
        who, dart, at = (np.concatenate(x) for x in zip(*landed, strict=True))
        slot = who * size + (mixed(dart) % np.uint64(size)).astype(np.int64)
        late_first = np.argsort(-at)  # of several writes to one place the last stays
        sketch.reshape(-1)[slot[late_first]] = dart[late_first]
        wait = wait[(sketch[wait] == 0).any(1)]
        until[wait] *= 2
    return sketch


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> (id, two sums that identify the set, its size, band keys)."""
    for batch in batches:
        for first, part in groups(batch.column(1)):
            texts = Texts(part)
            owner, keys, _ = runs(texts)
            sketch = dart_sketch(owner, keys, np.ones(len(keys)), texts.n, BANDS * WIDTH)
            bands = np.zeros((texts.n, BANDS), np.uint64)
            for k in range(WIDTH):
                bands = mixed(bands * _STEP + sketch[:, k::WIDTH] + np.arange(BANDS, dtype=np.uint64))
            edges = np.searchsorted(owner, np.arange(texts.n + 1))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(keys ^ np.uint64(s)), dtype=np.uint64)]) for s in (7, 11)]
            same = [(s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums]
            offsets = pa.array(np.arange(0, BANDS * texts.n + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, texts.n), *map(pa.array, same), pa.array(np.diff(edges)),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))], ["id", "set_a", "set_b", "n", "bands"])


def _linked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``least`` or more. Texts travel
    rather than their sets of runs, which take several times the room."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in groups(batch.column(2)):
                rows = batch.slice(first, len(part))
                (owner_a, keys_a, _), (owner_b, keys_b, _) = (runs(Texts(rows.column(k))) for k in (2, 3))
                owner, keys = np.concatenate([owner_a, owner_b]), np.concatenate([keys_a, keys_b])
                order = np.lexsort((keys, owner))
                owner, keys = owner[order], keys[order]
                twice = (owner[1:] == owner[:-1]) & (keys[1:] == keys[:-1])
                both = np.bincount(owner[1:][twice], minlength=len(part))
                keep = both >= least * (np.bincount(owner, minlength=len(part)) - both) - 1e-9
                yield rows.select([0, 1]).filter(pa.array(keep))

    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _cells(cells: int):
    """(id, class_id, text) -> the cells of the runs in a group of texts, and how many runs fell into each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in groups(batch.column(2)):
                cell, n = np.unique(runs(Texts(part))[1] % np.uint64(cells), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(n)], ["cell", "n"])

    return count


def _rarest(common: np.ndarray, least: float):
    """(id, class_id, text) -> a row for each of the rarest runs of a set, as many as a linked
    set cannot lack; ``short`` marks those that are enough if the other set is not smaller.
    ``common`` has a bitmap for each level of frequency, which tells the cells above it."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in groups(batch.column(2)):
                owner, keys, _ = runs(Texts(part))
                bits = (keys % np.uint64(8 * common.shape[1])).astype(np.int64)
                order = np.lexsort((keys, (common[:, bits >> 3] >> (bits & 7) & 1).sum(0), owner))
                n = np.bincount(owner, minlength=len(part))
                place = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
                m, few = (n - np.ceil(share * n - 1e-9).astype(np.int64) + 1 for share in (least, 2 * least / (1 + least)))
                keep = place < m[owner]
                owner, place, run = owner[keep], place[keep], keys[order][keep]
                ids = [batch.column(k).slice(first, len(part)).take(pa.array(owner)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (run.view(np.int64), place, n[owner], place < few[owner]))],
                                                 ["id", "class_id", "run", "place", "n", "short"])

    return prefixes


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id that links of similarity
    ``least`` or more lead to) and ``kept`` (the document is that smallest one).

    Similarity is that of the sets of five-word runs (Jaccard). Texts without words equal
    each other. Ids are integers; a row with a null id is kept, without a class. Rows that
    repeat an id share its fate if they share its text. An empty table gives an empty result.
    """
    nameless = docs.where(F.col(id_col).isNull()).select(F.lit(None).cast("long").alias(id_col), F.lit(None).cast("long").alias("class_id"), F.lit(True).alias("kept"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketches = saved(docs.mapInArrow(_sketches, "id long, set_a long, set_b long, n long, bands array<long>"))
    members = saved(with_group_values(sketches.select("id", "set_a", "set_b", "n"), ["set_a", "set_b", "n"], F.min("id").alias("rep")).select("id", "rep"))

    # Buckets that hold different texts, and the most central one of each.
    keys = sketches.join(members.where("id = rep").distinct(), "id").where("n > 0").select("id", "n", F.explode(F.array_distinct("bands")).alias("band")).distinct()
    keys = saved(with_group_values(keys, ["band"], F.count(F.lit(1)).alias("size"), where="size > 1"))
    central = keys.groupBy("id").agg(F.sum("size").alias("rank")).withColumn("rank", F.struct("rank", (-F.col("id")).alias("b")))
    hubs = saved(keys.join(central, "id").groupBy("band").agg(F.max("rank").alias("hub")))  # so that the next join can split a band
    best = keys.join(hubs, "band").groupBy("id").agg(F.max("hub").alias("hub"))
    pairs = best.select(F.col("id").alias("a"), (-F.col("hub.b")).alias("b")).where("a != b")

    active = saved(central.select("id"))
    some = with_membership(docs, hash_of(F.col("id")), active.select(hash_of(F.col("id"))), "perhaps").where("perhaps").drop("perhaps")
    again = stored(sketches.groupBy("id").count().where("count > 1").select("id"))  # hardly any, so texts stay where they are
    texts = stored(some.join(again, "id", "left_anti").union(some.join(again, "id", "left_semi").dropDuplicates(["id"])))
    links = saved(_linked(pairs, texts, least))
    links = links.union(_other_links(keys, links, texts, least))

    classes = components(links)
    found = members.join(classes, members["rep"] == classes["node"], "left")
    found = found.select(F.col("id").alias(id_col), F.coalesce("class_id", "rep").alias("class_id"), (F.col("id") == F.coalesce("class_id", "rep")).alias("kept"))
    return found.union(nameless)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, whole: one document of each class."""
    found = near_duplicates(docs, id_col, text_col, least)
    return without(docs, found.groupBy(id_col).agg(F.max("kept").alias("kept")).where("NOT kept").select(id_col), id_col)


def _other_links(keys: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between classes that still meet in a bucket, which comparing with the central
    document alone has not shown."""
    classes = components(links)
    keys = keys.join(classes, keys["id"] == classes["node"], "left").select("band", "id", "n", F.coalesce("class_id", "id").alias("class_id"))
    mixed_bands = saved(keys.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high"))
    open_ids = saved(keys.join(mixed_bands, "band", "left_semi").select("id", "class_id", "n").distinct())
    texts_open = stored(open_ids.select("id", "class_id").join(texts, "id"))
    rare = stored(texts_open.mapInArrow(_rarest(_common(texts_open, open_ids.agg(F.sum("n")).first()[0] or 0), least), "id long, class_id long, run long, place long, n long, short boolean"))
    a, b = rare.where("short").alias("a"), rare.alias("b")
    needed = (F.col("a.n") + F.col("b.n")) * (least / (1 + least)) - 1e-9
    shared = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = a.join(b, (F.col("a.run") == F.col("b.run")) & (F.struct("a.n", "a.id") < F.struct("b.n", "b.id")) & (F.col("a.class_id") != F.col("b.class_id")) & (shared >= needed))
    return saved(_linked(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), texts_open, least))


def _common(texts: DataFrame, n_runs: int) -> np.ndarray:
    """A bitmap for each of LEVELS, with a bit for each cell that holds more runs than that, beyond
    its share of all. Cells grow in number with the runs: crowded ones would make every run look
    frequent, and frequent runs lead to pairs that grow with the square of the input."""
    cells = LEAST_CELLS
    while cells < min(n_runs, MOST_CELLS):
        cells *= 2
    counts = texts.mapInArrow(_cells(cells), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    above = [level + 3 * n_runs // cells for level in LEVELS]
    masks = [F.expr(f"bit_or(if(n > {n}, 1 << cast(cell % 8 AS INT), 0))").alias(f"mask_{k}") for k, n in enumerate(above)]
    found = counts.where(F.col("n") > above[0]).groupBy(F.expr("cell div 8").alias("at")).agg(*masks).toPandas()  # MOST_CELLS / 8 rows at most, whatever the input
    common = np.zeros((len(LEVELS), cells // 8), np.uint8)
    for k in range(len(LEVELS)):
        common[k, found["at"].to_numpy(np.int64)] = found[f"mask_{k}"].to_numpy(np.uint8)
    return common
