"""Column helpers shared by the operators of this package (Spark functions only)."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it.

    Inside a lambda, Spark would compute it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def one_space(text: Column) -> Column:
    """The text with each run of blanks replaced by one space; null becomes empty.

    Plain replacements are much cheaper than a regular expression, which is only
    needed for the few texts that hold two blanks in a row.
    """
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null and blank texts."""
    words = F.trim(one_space(text))
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "", 0).otherwise(spaces + 1).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, which survives
    the loss of executors. Only a local session gets a folder of its own when
    ``spark.checkpoint.dir`` is unset."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_checkpoint_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table below the checkpoint folder and read back, for texts and
    for loops that join a table with itself.

    A checkpoint keeps the size that Spark estimated, and a join multiplies the sizes of its
    sides: with each pass that number has twice as many digits, until planning takes
    longer than the work. A table read back has the size of its files.
    """
    path = work_folder(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checkpoint_dir(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(tempfile.mkdtemp(prefix="strata-"), "checkpoints")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder, for files that tasks share."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_checkpoint_dir(spark))
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
