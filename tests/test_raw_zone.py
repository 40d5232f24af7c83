"""Landing into the raw zone on small made-up files: byte-for-byte storage, the
manifest, rejected names, reruns, resuming a crashed snapshot and the listing."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import zipfile

import pytest

from strata.operators import landing as G

RUN = dt.datetime(2024, 3, 4, 5, 6, 7)
FILES = [("a.csv", b"id,name\n1,\"x \"\"q\"\"\"\n"), ("empty.csv", b""), ("_hidden.csv", b"h\n"),
         ("acentuação.csv", "ção\n".encode()), ("with blank.csv", b"b\n")]


def _files(spark, rows):
    return spark.createDataFrame(rows, "name STRING, content BINARY")


def _lake():
    return tempfile.mkdtemp(prefix="strata-lake-")


def test_select_files_case_and_depth(spark):
    df = spark.createDataFrame([(n,) for n in ["a.csv", "B.CSV", "c.txt", "d/e.csv", ".x.csv", "f.csv.gz", " g.csv"]],
                               "name STRING")
    assert sorted(r.name for r in G.select_files(df).collect()) == [" g.csv", ".x.csv", "a.csv"]
