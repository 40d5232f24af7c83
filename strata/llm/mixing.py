"""Mixing sources to target weights by entropy balancing.

Each document gets a rate at which it is taken. Of all rates that meet the token target
of every source and stay below ``most`` copies, the ones closest to 1 (in relative
entropy) are ``min(most, exp(tilt * size))`` with one tilt per source. Newton's method
finds the tilts on the counts of documents per source and size, and the rates are then
rounded to whole copies so that the rounding errors of a source cancel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, saved, stored, word_count
from strata.llm.numbering import number_rows

#: Relative distance to the target at which a source is balanced, and the most steps taken.
TOLERANCE, STEPS = 1e-7, 60


def source_targets(sizes: DataFrame, weights: list[float], most: float, share: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no`` (order by code point, null last)
    and ``target``: the part of ``share`` times all sizes that the source's weight asks
    for. Targets stop at ``most`` times the source's size; what lies above is shared
    again by weight.
    """
    ordered, _ = number_rows(sizes.withColumn("no_source", F.col("source").isNull()), ["no_source", "source"], "source_no")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights)).cast("int"))
    ordered = saved(ordered.drop("no_source").withColumn("weight", weight).withColumn("limit", F.col("source_size") * most))
    total = (ordered.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, None  # words for each unit of weight; it only rises
    while level != before:
        before = level
        full = F.col("weight") * level > F.col("limit")
        taken, open_weight = ordered.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        level = max(level, (total - (taken or 0)) / open_weight) if open_weight else level
    return ordered.withColumn("target", F.least("limit", F.col("weight") * level)).drop("weight")


def _rate(tilt: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(tilt * F.col("size") / F.col("mean_size"), F.lit(50.0))))


def balance(cells: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """The tilt of each source, by Newton steps within a closing bracket.

    ``cells`` has source_no, size and the number of documents n. Every step is one
    aggregation over the cells.
    """
    state = sources.select("source_no", "target", "limit", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
                           F.lit(None).cast("double").alias("high"), (F.col("target") >= F.col("limit")).alias("done"))
    for _ in range(STEPS):
        rate, words = _rate(F.col("tilt"), most), F.col("n") * F.col("size")
        slope = F.when(rate < most, words * rate * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = (cells.join(state.where(~F.col("done")), "source_no").groupBy("source_no")
                .agg(F.sum(words * rate).alias("got"), F.sum(slope).alias("slope")))
        miss = F.col("got") - F.col("target")
        state = (state.join(sums, "source_no", "left")
                 .withColumn("low", F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("high", F.when(miss > 0, F.col("tilt")).otherwise(F.col("high")))
                 .withColumn("done", F.col("done") | F.coalesce(F.abs(miss) <= TOLERANCE * F.col("target"), F.lit(True)))
                 .withColumn("next", F.col("tilt") - miss / F.nullif(F.col("slope"), F.lit(0.0)))  # null: halve or double instead
                 .withColumn("next", F.when((F.col("next") > F.coalesce("low", F.lit(-1e9))) & (F.col("next") < F.coalesce("high", F.lit(1e9))), F.col("next"))
                             .when(F.col("low").isNull(), F.col("high") * 2 - 1).when(F.col("high").isNull(), F.col("low") * 2 + 1)
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")))
                 .drop("got", "slope", "next"))
        state = stored(state)
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("source_no", "tilt")


def round_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size get one copy more, for one source.

    From the largest size down, each count is rounded so that it also makes up for what
    rounding has left open before. What stays open in the end is about the smallest size
    that has a fraction. The frame has one row for each size, however many documents.
    """
    cells = cells.sort_values("size", ascending=False)
    owed, extra = 0.0, []
    for size, n, part in zip(cells["size"].tolist(), cells["n"].tolist(), cells["part"].tolist(), strict=True):
        wanted = n * part
        more = min(n, max(0, round(wanted + owed / size if size else wanted))) if part > 0 else 0
        owed += (wanted - more) * size
        extra.append(more)
    return cells.assign(extra=extra)[["source_no", "size", "extra"]]


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), most: float = 3, share: float = 1.0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (double, both in the unit of the size
    column) and ``copies`` (int, 0 to ``most``): how often the mix takes the document.

    ``weights`` go to the sources by code point, null last, and repeat. What a source
    gives misses its target by about its smallest documents. Documents of size 0 keep one
    copy, or ``most`` where the whole source is taken so often. Reruns agree: a hash of the
    id says which documents of one size get the copy more; only rows that tie on source,
    size and id may swap copies. Null sizes count as 0; an empty table gives an empty result.
    """
    docs = docs.drop("source_size", "target", "copies")
    names = {x: free_name(docs, f"mix_{x}") for x in ("source", "size", "hash", "place", "null")}
    source, size, mixed, place, null = names.values()
    rows = (docs.withColumn(source, F.col(source_col)).withColumn(size, F.coalesce(F.col(size_col), F.lit(0)).cast("long"))
            .withColumn(null, F.col(source_col).isNull()).withColumn(mixed, F.xxhash64(id_col)))
    rows, _ = number_rows(rows, [null, source, size, mixed, id_col], place)
    cells = saved(rows.groupBy(F.col(source).alias("source"), F.col(size).alias("size"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("start")))
    totals = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    sources = saved(source_targets(totals, list(weights), most, share)
                    .withColumn("mean_size", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9))))
    cells = saved(cells.join(sources, cells["source"].eqNullSafe(sources["source"])).drop(sources["source"]))
    tilts = balance(cells, sources, most)
    rate = F.when(F.col("target") >= F.col("limit"), F.lit(float(most))).otherwise(_rate(F.col("tilt"), most))
    cells = saved(cells.join(tilts, "source_no").withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole")))
    extra = cells.select("source_no", "size", "n", "part").groupBy("source_no").applyInPandas(round_cells, "source_no long, size long, extra long")
    cells = (cells.join(extra, ["source_no", "size"])
             .select(F.col("source").alias("cell_source"), F.col("size").alias("cell_size"), "start", "whole", "extra", "source_size", "target"))
    more = (F.col(f"r.{place}") - F.col("c.start") < F.col("c.extra")).cast("int")
    return (rows.alias("r").join(cells.alias("c"), F.col(f"r.{source}").eqNullSafe(F.col("c.cell_source")) & (F.col(f"r.{size}") == F.col("c.cell_size")))
            .select(*(F.col(f"r.`{c}`") for c in docs.columns), "c.source_size", "c.target", (F.col("c.whole") + more).cast("int").alias("copies")))


def take_copies(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", **mix) -> DataFrame:
    """``docs`` with every row as often as ``mix_sources`` takes it, measured in words.

    The sources are balanced without the texts, which move once, to their number of copies.
    Rows that repeat an id, source and size are taken equally often.
    """
    size, copies = free_name(docs, "mix_size"), free_name(docs, "mix_copies")
    docs = docs.withColumn(size, word_count(F.col(text_col)))
    key = [id_col, source_col, size]
    taken = mix_sources(docs.select(*key), size, source_col, id_col, **mix).groupBy(*key).agg(F.max("copies").alias(copies))
    same = [F.col(f"d.`{c}`").eqNullSafe(F.col(f"t.`{c}`")) for c in key]
    rows = docs.alias("d").join(taken.where(F.col(copies) > 0).alias("t"), same).select("d.*", copies)
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies, size)
