"""Reading landed CSV export files into typed rows with lineage.

A quoted value may hold line breaks, so a line of a file is not always a row. To read one
large file with many tasks nevertheless, each block of it is handled by itself: the number
of quotes in all blocks before tells whether a block begins inside a quoted value. Within
the block, rows end at the line breaks outside quotes. Only the row that goes on in the next
block is put together afterwards.

Fields are typed by the given schema; text is kept exactly as written (no trimming), a
quoted empty field is an empty string and an unquoted empty field is null. A line with too
few or too many fields, or a value its type cannot hold, is kept: its typed columns are null
and ``corrupt`` holds the raw line. ``source_file`` is the file the row came from. A value that
holds a quote must be quoted, with the quote doubled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Ship this module's code with each task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A null marker that cannot occur in text, so only unquoted empty fields are null.
_NO_NULL_TEXT = "\u0000"

_WHOLE, _ENDS, _BEGINS = 0, 1, 2  # a whole row; what an earlier block's row has here; a row that goes on


def _cut(inside: set[tuple[str, int]]):
    """Task function: lines (text, file, block) of whole blocks -> rows and parts of rows
    (file, block, part, text). ``inside`` has the blocks that begin within quotes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, open_row, part = None, None, _WHOLE  # open_row: lines of the row that is not at its end
        in_header = False

        def rows(texts: list | pa.Array, part: int) -> pa.RecordBatch:
            n = len(texts)
            return pa.RecordBatch.from_arrays([pa.array([block[0]] * n, pa.string()), pa.array([block[1]] * n, pa.int64()), pa.array([part] * n, pa.int32()),
                                               pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string())], ["file", "block", "part", "text"])

        def left() -> Iterator[pa.RecordBatch]:
            if open_row is not None:
                yield rows(["\n".join(open_row)], part if part == _ENDS else _BEGINS)

        for batch in batches:
            text, files, blocks = batch.columns
            odd = pc.bit_wise_and(pc.count_substring(text, '"'), 1).to_numpy(zero_copy_only=False).astype(bool)
            numbers = blocks.to_numpy(zero_copy_only=False)
            names = pc.dictionary_encode(files).indices.to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (names[1:] != names[:-1])) + 1
            for begin, end in zip([0, *edges], [*edges, len(numbers)], strict=True):
                if begin == end:
                    continue
                own = (files[int(begin)].as_py(), int(numbers[begin]))
                turns = np.flatnonzero(odd[begin:end]) + begin  # lines that open or close a row
                at = begin
                if own != block:
                    yield from left()
                    block = own
                    open_row, part = ([], _ENDS) if own in inside else (None, _WHOLE)
                    in_header = own[1] == 0 and bool(odd[begin])
                    at += own[1] == 0 and not in_header
                for turn in turns:
                    if open_row is None:
                        if turn > at:
                            yield rows(text.slice(at, turn - at), _WHOLE)
                        open_row = [text[int(turn)].as_py()]
                    else:
                        open_row += text.slice(at, turn + 1 - at).to_pylist()
                        if not in_header:
                            yield rows(["\n".join(open_row)], part)
                        open_row, part, in_header = None, _WHOLE, False
                    at = turn + 1
                if at < end:
                    if open_row is None:
                        yield rows(text.slice(at, end - at), _WHOLE)
                    else:
                        open_row += text.slice(at, end - at).to_pylist()
        yield from left()
    return cut


def csv_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(source_file, text) of every row of the CSV files, header and blank lines left out. Only
    the quote counts of the blocks (one number each) pass through the driver."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).withColumn("before", F.sum("n").over(before))
    inside = {(r.file, r.block) for r in counts.where("before % 2 = 1").collect()}

    cut = lines.mapInArrow(_cut(inside), "file STRING, block BIGINT, part INT, text STRING")
    # A row that began in an earlier block has at most one part in each block.
    parts = cut.where(F.col("part") != _WHOLE)
    order = Window.partitionBy("file").orderBy("block", "part")
    joined = (parts.withColumn("row", F.sum((F.col("part") == _BEGINS).cast("int")).over(order)).groupBy("file", "row")
              .agg(F.sort_array(F.collect_list(F.struct("block", "part", "text"))).alias("parts"))
              .select("file", F.col("parts")[0]["block"].alias("block"), F.array_join("parts.text", "\n").alias("text")))
    rows = cut.where(F.col("part") == _WHOLE).select("file", "block", "text").unionByName(joined)
    return rows.select(F.col("file").alias("source_file"), F.regexp_replace("text", "\r$", "").alias("text")).where("text != ''")


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Typed rows of the CSV files at ``path`` (files or folders, header line first), plus
    ``corrupt`` and ``source_file``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType([*schema.fields, StructField("corrupt", StringType(), True)])
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt", "nullValue": _NO_NULL_TEXT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw = csv_rows(spark, path).select("source_file", F.from_csv("text", full.simpleString(), options).alias("row"))
    corrupt = F.col("row.corrupt")
    return raw.select(*(F.when(corrupt.isNull(), F.col("row")[f.name]).alias(f.name) for f in schema.fields), corrupt.alias("corrupt"), "source_file")
