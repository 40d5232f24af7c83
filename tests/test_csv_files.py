"""CSV files read by many tasks: the same rows as Python's reader gives, however the file is
cut into blocks, on made-up values with line breaks, quotes and commas."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from strata.sources.csv_files import read_csv

SCHEMA = "id BIGINT, note STRING, amount DOUBLE"


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    for name, value in zip(names, ("2000", "0")):
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_file_many_tasks(spark, small_blocks, ending):
    rng, folder = random.Random(1), tempfile.mkdtemp(prefix="strata-csv-")
    pieces = ["plain", 'say "hi"', "a,b", "\n", "\n\n", " blank ", "é", '"', '""', ""]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(6))), rng.random()) for i in range(3000)]
    rows[1000] = (1000, "long\n" * 3000, 1.0)  # spans several blocks
    for name, part in (("a.csv", rows[:2900]), ("b.csv", rows[2900:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, quoting=csv.QUOTE_NONNUMERIC, lineterminator=ending)
            out.writerow(["id", "note", "amount"])
            out.writerows(part)
    found = read_csv(spark, folder, SCHEMA)
    assert found.rdd.getNumPartitions() > 20
    got = found.collect()
    assert sorted((r.id, r.note, r.amount) for r in got) == rows
    assert {r.corrupt for r in got} == {None}
    assert {os.path.basename(r.source_file): r.id >= 2900 for r in got} == {"a.csv": False, "b.csv": True}


def test_headers_go_but_rows_like_them_stay(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    for name, header in (("a.csv", "x,y"), ("b.csv", '"x\n1",y')):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(f"{header}\nx,y\n1,2\n")
    assert sorted((r.x, r.y) for r in read_csv(spark, folder, "x STRING, y STRING").collect()) == [("1", "2")] * 2 + [("x", "y")] * 2


def test_malformed_lines_and_nulls(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-csv-"), "x.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,note,amount\n1,,2.5\n2,"",\n3,4\n\n5,a,1,b\nx,a,1\n6,"two\nlines",1,\n7,end,0')
    found = read_csv(spark, path, SCHEMA)
    assert sorted((r.id, r.note, r.amount) for r in found.where("corrupt IS NULL").collect()) == [(1, None, 2.5), (2, "", None), (7, "end", 0.0)]
    bad = found.where("corrupt IS NOT NULL")
    assert sorted(r.corrupt for r in bad.select("corrupt").collect()) == ["3,4", "5,a,1,b", '6,"two\nlines",1,', "x,a,1"]
    assert bad.count() == 4 and bad.where("id IS NULL AND note IS NULL AND amount IS NULL").count() == 4
