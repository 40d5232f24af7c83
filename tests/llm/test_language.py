"""Language identification: accuracy on documents held out, letter groups of long texts, odd rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from comparison import data_root
from strata.llm import jobs, language


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = jobs.name_languages(spark, folder).join(spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.98 and 0 <= right[1] <= right[2] <= 1


def test_groups_of_letters(monkeypatch):
    text = "Ein Haus, ein HAUS! Zwei\n\nHäuser 12 x"
    padded = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    groups = [padded[i : i + k] for k in (1, 2, 3) for i in range(len(padded) - k + 1)]
    want = Counter(g for g in groups if g != " " and g[1:2] != " " or len(g) == 2)
    code = lambda g: sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))
    for piece in (2**20, 7, 3):  # long texts are taken in pieces
        monkeypatch.setattr(language, "PIECE", piece)
        assert dict(zip(*(x.tolist() for x in language.letter_groups(text)), strict=True)) == {code(g): n for g, n in want.items()}


def test_odd_rows_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(language, "HELD", 50)  # counts are passed on often
    texts = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("12 !", "de"), ("", None), ("le chat", None)]
    docs = spark.createDataFrame([(*t, i, "old") for i, t in enumerate(texts * 5)], "text string, lang string, key long, score string")
    profiles = language.learn_profiles(docs)
    assert profiles.languages == ["de", "en"]
    found = language.identify(docs, profiles)
    assert found.columns == ["lang", "key", "lang_pred", "score"]
    assert {(r.key % 6, r.lang_pred) for r in found.collect() if r.key % 6 != 5} == {(0, "en"), (1, "de"), (2, "und"), (3, "und"), (4, "und")}
    nothing = language.learn_profiles(docs.limit(0))
    assert {tuple(r) for r in language.identify(docs, nothing).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language.identify(docs.limit(0), profiles).count() == 0
