"""The operators applied to the tables of one folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm import pieces, warc
from strata.llm.columns import one_space, word_count, work_folder
from strata.llm.exact_dedup import mark_copies
from strata.llm.language import identify, learn_profiles
from strata.llm.licences import scan_licences
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicates
from strata.llm.quality import judge
from strata.llm.resampling import resample
from strata.llm.sharding import shard_rows
from strata.llm.url_filter import filter_urls
from strata.llm.whitening import finite, whiten
from strata.session import read_table


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a shuffle into 40 shards of equal row counts, with the
    size and checksum that a loader compares. Only these few bytes a document move."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return (shard_rows(docs, ["doc_id", "size", "text_crc32"], 40)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, with the digest of each text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.sha2(one_space(F.col("text")), 256).alias("text_sha256"))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mix_sources(docs).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and the one of each that stays."""
    return near_duplicates(read_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: the digest and kind of each capture."""
    path = work_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    found = warc.captures(warc.read_records(spark, path))
    field = lambda name: F.regexp_extract(F.col("metadata")[0], rf"(?m)^{name}: (-?\d+)\r?$", 1)
    return found.select(F.nullif(field("page-id"), F.lit("")).cast("long").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
                        F.col("response.digest").alias("payload_digest"), F.col("response.kind").alias("record_type"),
                        F.nullif(field("refers-to-page"), F.lit("")).cast("long").alias("refers_to"), "url",
                        F.substring_index(F.col("requests")[0], "\r\n", 1).alias("request"), F.length("response.payload").alias("held_bytes"))


@F.pandas_udf(StringType())
def _ids_sha256(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest())


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The length and digest of every document's SentencePiece ids, and the digest of the
    text that they decode to."""
    model = model or tokenizer_model()
    coded = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    coded = coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_sha256("ids").alias("ids_sha256"), "ids")
    return pieces.decode(coded, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document mentions or quotes."""
    return scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))


#: Which parts of the crawled hosts a corpus takes, decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's url. Pages are named after the document they show: the
    last number of the path is its id, under which it may have a label. Toxic pages and
    those of low quality count as bad."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.expr("try_cast(regexp_extract(url, '([0-9]+)[^0-9/?#]*/?(?:[?#].*)?$', 1) AS BIGINT)").alias("doc_id"))
    labels = (read_table(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).alias("bad")))
    return (filter_urls(pages.join(labels, "doc_id", "left"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "bad_share", "at_least"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of several lines that an earlier
    one has: its size in words and its digest."""
    left = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_removed", word_count(F.col("text")).alias("n_words"), F.sha2("text", 256).alias("text_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, rounded to steps of 1/256
    beforehand, and how far each lies from the mean, as an exact whole number."""
    vectors = read_table(spark, folder, "embeddings").where(finite(F.col("embedding")))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("x"))
    found, fit = whiten(vectors, "x", 4)
    shape = "vec_id", F.col("place") + 1, F.lit(fit.n if fit else 0).cast("long"), "deviation", "whitened", "explained", F.lit(fit.identity_error if fit else 0.0)
    sums, shares = (F.lit(x).cast(f"array<{kind}>") for x, kind in ((fit.sums if fit else [], "long"), (fit.shares if fit else [], "double")))
    away = lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fit.n if fit else 0).cast("long")), s)  # null where a long can't hold it
    deviation = F.aggregate(F.zip_with("x", sums, away), F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).withColumn("explained", F.get(shares, F.col("place")))
    return found.select(*shape).toDF("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread as in the benchmark."""
    target = read_table(spark, folder, "benchmark").select("text")
    return resample(read_table(spark, folder, "documents").select("doc_id", "text"), target, share=(10, 100), seed=2024)


def name_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name theirs; the
    others are held out, to measure how often it is right."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1)
    return identify(docs.select("doc_id", "held_out", "text"), learn_profiles(docs.where("NOT held_out")))
