"""Documents drawn so that their words are spread as in a set of target texts.

Words are hashed into buckets. How much more often the target texts use a bucket than the
corpus does is its gain; the gains of a document's words add up to its weight. A random
term of each document turns the weights into chances: the documents with the highest sums
are the draw.

Where the draw ends is found without sorting all documents. Every partition names the median
of its open documents. The median of these, weighted by how many documents each stands
for, has a quarter of all open documents on either side at least, so every comparison with
it settles a quarter or more. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import work_folder
from strata.llm.numbering import number_rows

BUCKETS = 10_000
#: Lower-cases A-Z; all other ASCII characters but digits and letters become blanks.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The buckets of all runs of 1 to ``longest`` words."""
    runs = words if longest == 1 else [b" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts (the only column) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                total += np.bincount(_buckets(_words(text.as_py()), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row a bucket
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _luck(seed: int, key: object) -> int:
    """The random term (thousandths of a Gumbel variable) of a document, from its id alone."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                words = _words(text.as_py())
                runs = _buckets(words, longest, len(gains))
                weight = int(gains[runs].sum())
                rows.append((len(words), len(runs), weight, weight + _luck(seed, key)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], [id_col, "n_words", "n_features", "weight", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, n_words long, n_features long, weight long, score long")


def _weighted_median(medians: list, sizes: list[int]):
    """The first of the sorted medians up to which half of all rows are counted."""
    half, seen = sum(sizes) / 2, 0
    for median, size in sorted(zip(medians, sizes, strict=True), key=lambda x: x[0]):
        seen += size
        if seen >= half:
            return median
    raise ValueError("no rows")


def first_rows(runs: DataFrame, sizes: dict[int, int], by: str, then: str, k: int) -> dict[int, int]:
    """How many rows of each sorted run belong to the first ``k`` of all.

    ``runs`` holds the rows of all runs with the number of their ``run`` and their place
    ``at`` in it, in the order of ``by`` and ``then`` (null first); ``sizes`` has the length of
    each run. Rows that tie on both are told apart by run and place.
    """
    names = [by, then, "run", "at"]
    key = F.struct(*names)
    low, high = dict.fromkeys(sizes, 0), dict(sizes)  # rows before low are in, rows from high on are out
    least = most = None
    while sum(low.values()) < k < sum(high.values()):
        rows = runs  # the bounds let files skip what is settled
        rows = rows if least is None else rows.where(F.col(by) >= least)
        rows = rows if most is None else rows.where(F.col(by) <= most)
        middle = [(run, (low[run] + high[run]) // 2) for run in sizes if low[run] < high[run]]  # one a run
        middle = F.broadcast(runs.sparkSession.createDataFrame(middle, "run int, at long"))
        medians = rows.join(middle, ["run", "at"]).select(*names).collect()
        pivot = _weighted_median([(r[0], r[1] is not None, r[1] or 0, r[2], r[3]) for r in medians], [high[r[2]] - low[r[2]] for r in medians])
        pivot = (pivot[0], pivot[2] if pivot[1] else None, *pivot[3:])
        upto = rows.where(key <= F.struct(*(F.lit(v).cast(runs.schema[n].dataType).alias(n) for n, v in zip(names, pivot, strict=True))))
        upto = {r["run"]: r["upto"] for r in upto.groupBy("run").agg((F.max("at") + 1).alias("upto")).collect()}
        upto = {run: max(upto.get(run, 0), low[run]) for run in sizes}
        if sum(upto.values()) <= k:
            low, least = upto, pivot[0]
        else:  # the pivot itself is out
            high, most = upto | {pivot[2]: upto[pivot[2]] - 1}, pivot[0]
    return low if sum(low.values()) == k else high


def resample(docs: DataFrame, target: DataFrame, share: tuple[int, int], seed: int, id_col: str = "doc_id", text_col: str = "text",
             longest: int = 1, buckets: int = BUCKETS, least_words: int = 20) -> DataFrame:
    """Every document's id, n_features (runs of 1 to ``longest`` words), weight, score and
    rank: 1, 2, 3 and so on for those drawn, the highest scores first, else null.

    ``target`` holds the target texts in its only column. The draw takes the ``share`` (a
    fraction as two whole numbers) of all documents with ``least_words`` words or more, rounded
    down. Ties go to the smaller id, null ids first. Null texts have no words. Rows that repeat an
    id and text are drawn each by itself. Ids are numbers. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs.select(text_col), longest, buckets), bucket_counts(target, longest, buckets))
    scored = weigh(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gains, seed, "id", "text", longest)
    able = F.col("n_words") >= least_words
    # Within each partition: documents that may be drawn first, then by falling score.
    path = work_folder(spark, "scores")
    (scored.withColumn("low", -F.col("score")).sortWithinPartitions(~able, "low", "id").withColumn("run", F.spark_partition_id())
     .withColumn("at", F.monotonically_increasing_id().bitwiseAND(2**33 - 1)).write.parquet(path))
    scored = spark.read.parquet(path)
    sizes = {r["run"]: r["count"] for r in scored.where(able).groupBy("run").count().collect()}  # one row a partition
    drawn = first_rows(scored.where(able), sizes, "low", "id", sum(sizes.values()) * share[0] // share[1])
    drawn = F.broadcast(spark.createDataFrame(list(drawn.items()), "run int, drawn long"))
    scored = scored.join(drawn, "run", "left").withColumn("drawn", able & (F.col("at") < F.coalesce("drawn", F.lit(0))))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    winners, _ = number_rows(scored.where("drawn"), ["low", "id"], "place")
    return winners.select(*columns, (F.col("place") + 1).alias("rank")).unionByName(scored.where("NOT drawn").select(*columns, F.lit(None).cast("long").alias("rank")))
