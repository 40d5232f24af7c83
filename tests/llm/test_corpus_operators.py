"""The corpus operators against plain Python on small made-up texts."""

import base64
import hashlib
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, licences, near_dedup, pieces, warc
from strata.llm.components import components
from strata.llm.exact_dedup import drop_copies, mark_copies
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.membership import with_membership
from strata.llm.mixing import mix_sources, take_copies
from strata.llm.near_dedup import drop_near_duplicates, near_duplicates
from strata.llm.quality import judge
from strata.llm.sharding import shard_rows
from strata.llm.url_filter import filter_urls

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="no SentencePiece model")
SCHEMA = "doc_id long, text string, source string, kept string, rows int, hash string, n int"
#: Made-up rows: null ids and texts, a repeated row, a repeated id, blanks only, a very long word, and columns that clash with names the operators use.
ODD = [(1, "a b  c\nd", "x", "k", 1, "h", 1), (1, "a b  c\nd", "x", "k", 1, "h", 1), (1, "other text", "x", "k", 1, "h", 1), (None, "a b c d", None, None, None, None, None),
       (None, None, None, None, None, None, None), (2, "", "y", "k", 1, "h", 1), (3, " \t\n", "y", "k", 1, "h", 1), (4, "z" * 20000, "y", "k", 1, "h", 1), (5, "word " * 3000, "é", "k", 1, "h", 1)]
KEEP_ALL = {
    "shards": lambda d: shard_rows(d, ["doc_id", "text"], 3), "copies": mark_copies, "quality": judge, "licences": licences.scan_licences, "lines": drop_repeated_lines,
    "near copies": near_duplicates, "mix": lambda d: mix_sources(d.withColumn("size", F.length("text"))),
    "urls": lambda d: filter_urls(d.withColumn("bad", F.lit(None).cast("boolean")), {"net/": "block"}, url_col="text"),
}
DROP_SOME = {"first copies": drop_copies, "one of near copies": drop_near_duplicates, "mixed": take_copies}


@pytest.mark.parametrize("name", KEEP_ALL)
def test_odd_rows_all_get_a_result(spark, name):
    assert KEEP_ALL[name](spark.createDataFrame(ODD, SCHEMA)).count() == len(ODD)
    assert KEEP_ALL[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", DROP_SOME)
def test_whole_rows_stay(spark, name):
    docs = spark.createDataFrame(ODD, SCHEMA)
    left = DROP_SOME[name](docs)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} <= set(ODD)
    assert DROP_SOME[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = shard_rows(spark.range(1003).repartition(7), ["id"], 10).collect()
    again = shard_rows(spark.range(1003), ["id"], 10).collect()
    assert sorted(rows) == sorted(again)
    for shard in range(10):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (100, 101)
    assert [r.id for r in sorted(rows, key=lambda r: (r.slot, r.shard))][:20] != list(range(20))


def test_copies_are_equal_up_to_blanks(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\t", "\n", " \r\n"]).join(rng.choices("ab", k=rng.randint(0, 4))) for _ in range(300)]
    found = {r.doc_id: r for r in mark_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    plain = [re.sub(r"[ \t-\r]+", " ", t) for t in texts]
    for i, text in enumerate(plain):
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (plain.index(text), plain.count(text), plain.index(text) == i)
    assert drop_copies(spark.createDataFrame(ODD, SCHEMA)).where("text LIKE 'a b%'").count() == 1


def test_lengths_of_texts_are_compared_without_counting_characters(spark, monkeypatch):
    keys = []
    monkeypatch.setattr(exact_dedup, "with_membership", lambda docs, key, *more: keys.append(str(key)) or with_membership(docs, key, *more))
    same_start = "é" * 300
    texts = [same_start + "ö", same_start + "oe", same_start + "o", same_start + "ö", "ö", "oe", None, "", "oe"]
    found = mark_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.keep_id for r in sorted(found, key=lambda r: r.doc_id)] == [0, 1, 2, 0, 4, 5, 6, 6, 5]
    assert len(keys) == 1 and "octet_length" in keys[0]


def _similar(a: str, b: str) -> bool:
    runs = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    return len(runs[0] & runs[1]) >= 0.8 * len(runs[0] | runs[1]) - 1e-9


def test_no_link_between_near_copies_is_lost(spark):
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(120)) for _ in range(20)]
    for _ in range(140):  # copies of copies, a few words apart: chains whose ends are not similar
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(4000)}"
        texts.append(" ".join(words))
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and _similar(texts[i], texts[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(label))
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(100, 101)], "a long, b long"))
    assert dict(components(links).collect()) == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}


def test_quality_measures(spark):
    texts = ["one two\nthree #\none two\n\n\none two", "a b c d e f a b c d e g", "  é€ \x0b x|y", "plain words that say something quite ordinary about nothing much at all"]
    for row, text in zip(sorted(judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()), texts, strict=True):
        words, lines = re.findall(r"[^ \t-\r]+", text), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (row.kept and row.base_failed)
    assert row.kept


def test_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    docs = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.randint(1, 60)) for i in range(2000)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, size long")).collect()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(d[2] for d in docs))
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) < 60
        assert own[0].target <= 3 * own[0].source_size and max(r.copies for r in own) <= 3


def test_archives_give_the_pages_back(spark, tmp_path):
    trap = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # a payload that looks like a record
    pages = [(1, "http://a.net/\r\nx", trap), (2, None, trap), (3, "http://b.net", None), (4, "http://b.net", ""), (5, "", "é\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = warc.captures(warc.read_records(spark, str(tmp_path / "archives"))).collect()
    rows = {int(re.search(r"page-id: (\d+)", r.metadata[0])[1]): r for r in found}
    assert {i: r.response.kind for i, r in rows.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert bytes(rows[2].response.payload).decode() == trap and "refers-to-page: 2" in rows[1].metadata[0]
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (rows[i].response.payload_bytes, rows[i].response.digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert len(rows[i].requests) == 1


@needs_model
def test_ids_are_those_of_the_library(spark):
    import sentencepiece

    library, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(7)
    texts = [None, "", " ", "▁x  y", "<s> </s> <0x0A>", "日本語のテキスト" * 40, "-=" * 700, "\x00\U0001F600é"]
    texts += ["".join(rng.choices(["a", "e", "n", "the", "in", " ", "  ", "er", "é", "\n", "ssi", "0", "日"], k=rng.randint(1, 90))) for _ in range(500)]
    coded = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), MODEL)
    ids = dict(coded.collect())
    assert ids == {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in enumerate(texts)}
    assert dict(pieces.decode(coded, MODEL).collect()) == {i: library.decode(x) for i, x in ids.items()}


def test_licence_notices_are_found_by_position(spark):
    notice = licences.TEMPLATES["mit"][1]
    texts = ["Released Under The MIT-License, or CC BY-NC. under the mit license", f"intro words {notice} and more", "permission is hereby granted free of charge to park here", "under the Kelvin mit license"]
    rows = sorted(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [(r.base_labels, r.labels, r.n_base, r.first_word, r.last_word) for r in rows] == [
        ("cc-by-nc,mit", "cc-by-nc,mit", 3, 1, 9), ("", "mit", 0, None, None), ("", "", 0, None, None), ("", "", 0, None, None)]
    assert rows[0].score == 1 and 0.5 <= rows[1].score <= 1 and rows[2].score == 0


def test_a_short_line_that_names_a_licence_is_enough(spark):
    texts = {"This work is licensed under the GNU General Public License version 3.": "gpl", "Code: BSD License": "bsd", "terms: Mozilla Public License, v. 2.0": "mpl-2", "Mozilla Public License 1.1": "",
             "released under CC BY-SA 4.0 or the GNU GPL": "cc-by-sa,gpl", "the general public has a license for a gnu": ""}
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score, r.base_labels) for r in rows} == {i: (x, float(x != ""), "") for i, x in enumerate(texts.values())}


@pytest.mark.parametrize("others", [[], ["associated deal documentation files in restriction without any"] * 3])
def test_rare_words_are_those_of_all_texts(spark, others):
    notice = licences.TEMPLATES["mit"][1]
    texts = [notice[:notice.index(" and associated")], *others]  # the notice is never quoted whole
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {i: "" if i else "mit" for i in range(len(texts))}


def test_rules_and_host_reputation(spark):
    urls = [(f"http://bad.shop.com/{i}", True) for i in range(40)] + [(f"http://good.org/{i}", False) for i in range(60)]
    urls += [("HTTP://A.Example.NET/en/x?y", None), ("http://x.net/", None), ("http://x.net", None), ("http://bad.shop.com/new", None), ("http://other.org/", None), ("no url", None), (None, None)]
    rows = filter_urls(spark.createDataFrame(urls, "url string, bad boolean"), {"net/": "block", "example.net/en/": "allow"}).where("bad IS NULL").collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        "HTTP://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://x.net/": ("x.net", "/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
        "http://bad.shop.com/new": ("bad.shop.com", "/new", None, "block"), "http://other.org/": ("other.org", "/", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}


def test_shared_passages_go_wherever_they_begin(spark):
    rng = random.Random(2)
    line = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(12))
    passage, own = [line() for _ in range(40)], [[line() for _ in range(n)] for n in (3, 8, 5)]
    texts = ["\n".join([*own[0], *passage]), "\n".join([*own[1], *passage, line()]), "\n".join(own[2])]
    left = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert left[0].text == texts[0] and left[2].text == texts[2] and left[1].n_removed > 3
    kept = left[1].text.split("\n")
    assert set(own[1][:-1]) <= set(kept) and len(set(kept) & set(passage)) < 20


def test_a_repeated_line_as_long_as_a_passage_goes(spark):
    long, short = " ".join(f"w{i}" for i in range(51)), " ".join(f"w{i}" for i in range(40))
    texts = [f"{long}\none", f"two\n{long}\nthree", long, f"{short}\nfour", f"{short}\nfive", f"{long} more\nsix"]
    left = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert left == {0: texts[0], 1: "two\nthree", 2: "", 3: texts[3], 4: texts[4], 5: texts[5]}


def test_all_of_a_shared_passage_goes_however_short_its_lines(spark):
    rng = random.Random(4)
    line = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    passages = [[line(n) for n in sizes] for sizes in ((26, 25), (30, 10, 30, 5), (20, 20, 0, 11), (9,) * 6, (3,) * 17, (12,) * 20, (25, 25), (10,) * 5)]
    texts = ["\n".join([line(8), *p, line(7)]) for p in passages]
    again = [[line(5), line(4), *p, line(3)] for p in passages]
    chant = "\n".join(["la " * 11 + "la"] * 20)
    texts += ["\n".join(x) for x in again] + [chant]
    left = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    cut = ["\n".join(x if len(" ".join(p).split()) <= 50 else [*x[:2], x[-1]]) for x, p in zip(again, passages, strict=True)]
    assert [left[i][0] for i in range(len(texts))] == [*texts[:len(passages)], *cut, "\n".join(chant.split("\n")[:5])]
    assert left[len(passages)][1] == 2 and left[len(texts) - 1][1] == 15


def test_repeated_passages_are_those_of_a_plain_search(spark):
    """Made-up texts of few different lines, so that passages meet, overlap and repeat within a text."""
    rng = random.Random(8)
    pool = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice((3, 9, 14, 26, 55)))) for _ in range(60)] + ["", " \t"]
    blocks = [rng.choices(pool, k=rng.randint(2, 9)) for _ in range(12)]
    texts = [[x for _ in range(rng.randint(1, 4)) for x in (rng.choice(blocks) if rng.random() < 0.6 else rng.choices(pool, k=4))] for _ in range(60)]
    first, expected = {}, []
    for n, lines in enumerate(texts):
        full, gone = [i for i, x in enumerate(lines) if x.strip()], set()
        size = lambda a, b: sum(len(lines[i].split()) for i in full[a:b])
        spans = [(a, b) for a in range(len(full)) for b in range(a + 1, len(full) + 1) if size(a, b) > 50 and (size(a + 1, b) <= 50 or size(a, b - 1) <= 50)]
        for a, b in spans:
            doc, to = first.setdefault(tuple(lines[i] for i in full[a:b]), (n, b))
            gone |= set(range(max(a, to) if doc == n else a, b)) if (doc, to) != (n, b) else set()
        blank = {i for k in gone if k + 1 in gone for i in range(full[k], full[k + 1])}
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in blank | {full[k] for k in gone}))
    docs = spark.createDataFrame([(n, "\n".join(x)) for n, x in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == expected
    assert sum(e != "\n".join(x) for e, x in zip(expected, texts, strict=True)) > 20


def test_an_edited_text_pasted_many_times_is_a_near_copy(spark):
    rng = random.Random(21)
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(9999)}" for _ in range(200)]
        edited = words[:-1] + ["changed"]
        texts += [" ".join(words), " ".join(edited * 10)]
    assert all(_similar(a, b) for a, b in zip(texts[::2], texts[1::2], strict=True))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_near_copies_are_found_in_less_room_than_their_texts_take(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(9999)}" for _ in range(3000)]
        texts += [" ".join(words), " ".join([*words[:-1], "changed"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-"))
    found = near_duplicates(docs)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert found.where("kept").count() == 60
    assert sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files) < sum(map(len, texts))


def test_frequent_runs_stand_out_whatever_the_size_of_the_input(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAST_CELLS", 4096)
    monkeypatch.setattr(near_dedup, "MOST_CELLS", 4096)
    texts = [(i, i, " ".join(["the same five words here", *(f"w{i}x{k}" for k in range(60))])) for i in range(100)]
    common = near_dedup._common(spark.createDataFrame(texts, "id long, class_id long, text string"), 6100)
    assert 1 <= np.unpackbits(common[0]).sum() <= 3  # a crowded cell does not make its runs frequent
