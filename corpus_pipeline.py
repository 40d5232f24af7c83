"""A corpus made ready for training: from raw documents to token ids, in five stages.

Every stage is written as Parquet and read again, so a later stage that fails or loses
executors never repeats an earlier one. Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import free_name, work_folder
from strata.llm.exact_dedup import drop_copies
from strata.llm.jobs import tokenizer_model
from strata.llm.mixing import take_copies
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.pieces import encode
from strata.llm.quality import judge
from strata.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    others = [c for c in docs.columns if c != "text"]  # by themselves, as the measures have names of their own
    judged = judge(docs.select("text", F.struct(*(f"`{c}`" for c in others)).alias("others")), with_text=True)
    return judged.where("kept").select(*("text" if c == "text" else F.col(f"others.`{c}`") for c in docs.columns))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for, up to three times."""
    return take_copies(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the SentencePiece ids of their text in its place, in the column ``ids``
    (``_ids`` if they have one of that name)."""
    return encode(docs, tokenizer_model(), ids_col=free_name(docs, "ids"))


STAGES = [("quality rules", keep_good), ("exact duplicates", keep_first_copies), ("near duplicates", keep_one_of_near_copies),
          ("source mix", mix), ("token ids", tokenize)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on the documents of ``folder``."""
    docs, path = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
