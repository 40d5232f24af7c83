"""Zip archives of export files as a DataFrame of member files.

The folder is listed through ``pyarrow.fs``, because Spark's file sources pass over
empty files and names that begin with ``_`` or ``.``. Each task then opens its archives through ``pyarrow.fs`` (local disk, HDFS or an
object store alike) and unpacks their members piece by piece, so unpacking runs in
parallel across archives and a large member needs no more memory than a small one.
"""

from __future__ import annotations

import hashlib
import sys
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from strata.sources.raw_zone import PIECE_BYTES

# Ship this module's code with each task so executors need not have the package
# installed (on a cluster it may also be distributed with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive STRING, name STRING, size_bytes BIGINT, sha256 STRING"
CONTENT_SCHEMA = "archive STRING, name STRING, content BINARY, last BOOLEAN"


def _open(uri: str):
    fs, path = _located(uri)
    return fs.open_input_file(path)


def _located(uri: str):
    from pyarrow import fs as pafs
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri)


def _members(uri: str, keep: Callable[[str], bool] | None) -> Iterator[tuple[str, bytes, bool]]:
    """(name, piece, whether it is the last) of every file member of one archive, in stored
    order; an empty member has one empty piece. Reading a member to its end checks its CRC, so a
    corrupt archive raises and fails the task."""
    with _open(uri) as raw, zipfile.ZipFile(raw) as zf:
        for info in zf.infolist():
            if info.is_dir() or (keep is not None and not keep(info.filename)):
                continue
            with zf.open(info) as member:
                piece = member.read(PIECE_BYTES)
                while following := member.read(PIECE_BYTES):
                    yield info.filename, piece, False
                    piece = following
                yield info.filename, piece, True


def archive_paths(spark: SparkSession, folder: str, suffix: str = ".zip") -> DataFrame:
    """Paths of all archives in ``folder``, whatever their size and name, spread over
    tasks. An archive that is not a complete zip file fails when it is opened."""
    from pyarrow import fs as pafs
    fs, path = _located(folder)
    found = [(f"{folder.rstrip('/')}/{f.base_name}",) for f in fs.get_file_info(pafs.FileSelector(path))
             if f.type == pafs.FileType.File and f.base_name.endswith(suffix)]
    paths = spark.createDataFrame(found, "archive STRING")
    return paths.repartition(max(1, len(found)), "archive")


def extract_members(archives: DataFrame, keep: Callable[[str], bool] | None = None) -> DataFrame:
    """Every member file (directories excluded) of every archive: archive, name as stored, and
    its uncompressed bytes in rows of at most ``PIECE_BYTES``, which follow one another; ``last``
    marks the final one. ``keep`` filters member names before they are decompressed."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for uri in pdf["archive"]:
                for name, piece, last in _members(uri, keep):
                    yield pd.DataFrame({"archive": [uri], "name": [name], "content": [piece], "last": [last]})
    return archives.mapInPandas(unpack, CONTENT_SCHEMA)


def member_names(archives: DataFrame, keep: Callable[[str], bool] | None = None) -> DataFrame:
    """(archive, name) of every file member, read from each archive's central
    directory only: nothing is decompressed."""
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for uri in pdf["archive"]:
                with _open(uri) as raw, zipfile.ZipFile(raw) as zf:
                    rows += [(uri, i.filename) for i in zf.infolist()
                             if not i.is_dir() and (keep is None or keep(i.filename))]
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "name"])
    return archives.mapInPandas(names, "archive STRING, name STRING")


def member_digests(archives: DataFrame) -> DataFrame:
    """One row per member with its size and lower-case hex sha256; the bytes are
    hashed inside the task and never leave it."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for uri in pdf["archive"]:
                size, sha256 = 0, hashlib.sha256()
                for name, piece, last in _members(uri, None):
                    size += len(piece)
                    sha256.update(piece)
                    if last:
                        rows.append((uri, name, size, sha256.hexdigest()))
                        size, sha256 = 0, hashlib.sha256()
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "name", "size_bytes", "sha256"])
    return archives.mapInPandas(digest, MEMBER_SCHEMA)
