"""The draw against a plain-Python version, on made-up texts with gaps, copies and ties."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from strata.llm.resampling import resample


def _brute(docs, target, percent, seed, longest=1):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = lambda w: [" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1)]
    buckets = lambda text: [zlib.crc32(x.encode()) % 10_000 for x in runs(words(text))]
    have, want = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    S, T = have.total(), want.total()
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (S + 10_000) / ((have[b] + 1) * (T + 10_000))))
    rows = []
    for key, text in docs:
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        rows.append([key, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words(text))])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[: percent * len(able) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def test_draw_matches_plain_python(spark):
    rng = random.Random(3)
    vocabulary = ["Word", "wörter", "x1", "the", "of", "mitte", "été", "blue", "stone", "rain"]
    text = lambda n: rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.randrange(60))) for i in range(300)] + [(900, None), (901, ""), (902, "!? \x00 ~"), (903, "blue rain " * 5000)]
    docs += [(5, docs[5][1])] * 40  # one row very often
    target = ["blue rain of the blue stone", None, "rain RAIN"]
    frame, wanted = spark.createDataFrame(docs, "doc_id long, text string").repartition(7), spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest in ((10, 1), (55, 2), (0, 1), (100, 1)):
        found = resample(frame, wanted, (percent, 100), 2024, longest=longest).collect()
        assert sorted(map(tuple, found), key=repr) == _brute(docs, target, percent, 2024, longest)


def test_null_ids_ties_and_empty_tables(spark):
    wanted = spark.createDataFrame([("a b",)], "text string")
    rows = [(None, "a " * 20)] * 3 + [(1, "a " * 20), (2, "a " * 19)]
    found = resample(spark.createDataFrame(rows, "run long, at string"), wanted, (1, 2), 1, "run", "at").collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 5
    assert resample(spark.createDataFrame([], "doc_id long, text string"), wanted.limit(0), (1, 2), 1).collect() == []
