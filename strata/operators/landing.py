"""Landing operators: which files a landing run keeps, the object keys it builds,
and the API documents it stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.functions.time import snapshot_id_of
from strata.operators import api as A


def select_files(files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Top-level files whose name ends in ``suffix`` (case-sensitive). Files in a
    subfolder are dropped; empty and hidden-looking files are kept."""
    return files.filter(F.col("name").endswith(suffix) & ~F.col("name").contains("/"))


def snapshot_id(ts: F.Column) -> F.Column:
    """Snapshot folder id of a run time: yyyyMMdd_HHmmss of its UTC wall clock."""
    return snapshot_id_of(ts)


def snapshot_keys(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Per landed object with a matching run: the run, the snapshot id rebuilt from
    the run's start time, the key rebuilt from it, and whether it matches the
    stored key."""
    r = runs.select("run_id", "source", "snapshot_id",
                                      snapshot_id(F.col("started_ts")).alias("run_snapshot_id"))
    built = F.concat_ws("/", "source", "run_snapshot_id", "name")
    return (objects.join(r, ["source", "snapshot_id"])
                   .select("object_key", "run_id", "run_snapshot_id", built.alias("built_key"),
                           (built == F.col("object_key")).alias("key_matches")))


def api_documents(responses: DataFrame) -> DataFrame:
    """(name, content) of the API documents one landing stores: per endpoint and
    page the good response fetched last (then the greatest id), named
    ``<endpoint>_<page>.json`` and holding the UTF-8 bytes of its landed form."""
    docs = A.landed_documents(responses).join(responses.select("response_id", "page"), "response_id")
    latest = (docs.groupBy("endpoint", "page")
                  .agg(F.max_by("landed_text", F.struct("fetched_ts", "response_id")).alias("landed_text")))
    return latest.select(F.format_string("%s_%d.json", "endpoint", "page").alias("name"),
                         F.encode("landed_text", "UTF-8").alias("content"))


def first_failure(responses: DataFrame) -> DataFrame:
    """Responses that fail the status gate or whose body is not one valid JSON value,
    earliest requests first."""
    gate = A.status_gate(responses).select("response_id", "ok", "reason")
    parsed = A.parse_report(responses).select("response_id", "valid")
    checked = (responses.select("response_id", "endpoint", "page").join(gate, "response_id")
                        .join(parsed, "response_id", "left"))
    bad = checked.filter(~F.col("ok") | ~F.coalesce(F.col("valid"), F.lit(False)))
    return bad.withColumn("reason", F.coalesce("reason", F.lit("malformed_body")))


def latest_per_page(responses: DataFrame) -> DataFrame:
    """The latest response (then the greatest id) of every (endpoint, page), as one
    aggregation combined map-side."""
    latest = F.max_by(F.struct(*responses.columns), F.struct("fetched_ts", "response_id"))
    return responses.groupBy("endpoint", "page").agg(latest.alias("_r")).select("_r.*")
