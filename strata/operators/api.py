"""Operators over pages of the JSON product and user API.

A response is *good* when its status is 200 and its body is exactly one JSON
object. Strict validity is decided once per body by a pandas UDF
(``strata.functions.documents.check_json``); the records of good bodies are then
decoded JVM-side with ``from_json`` against a fixed schema, so field extraction,
unnesting and every aggregation stay in whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.documents import check_json, field_paths, landed_form
from strata.functions.money import TOTAL

PRICE = "decimal(12,2)"

PRODUCT_RECORD = (
    "id BIGINT, title STRING, category STRING, brand STRING, price DECIMAL(12,2), "
    "discountPercentage DOUBLE, rating DOUBLE, stock INT, tags ARRAY<STRING>, "
    "dimensions STRUCT<width: DOUBLE, height: DOUBLE, depth: DOUBLE>, "
    "reviews ARRAY<STRUCT<rating: INT, comment: STRING, reviewerName: STRING>>"
)
USER_RECORD = (
    "id BIGINT, firstName STRING, lastName STRING, age INT, email STRING, phone STRING, "
    "address STRUCT<address: STRING, city: STRING, state: STRING, postalCode: STRING>, "
    "company STRUCT<name: STRING, title: STRING>"
)


def status_gate(responses: DataFrame) -> DataFrame:
    """One row per response with ``ok`` and ``reason``: a transport error (null
    status or an error text) or an HTTP 4xx/5xx status fails the gate."""
    status = F.col("status")
    ok = F.col("error").isNull() & status.isNotNull() & ~status.between(400, 599)
    reason = (F.when(ok, F.lit(None).cast("string"))
               .when(status.isNull(), F.lit("transport"))
               .otherwise(F.concat(F.lit("http_"), status.cast("string"))))
    return responses.select("response_id", "endpoint", status.cast("int").alias("status"),
                            ok.alias("ok"), reason.alias("reason"))


def require_all_ok(gate: DataFrame) -> None:
    """Raise when any response failed the gate (the job's raise mode)."""
    failed = gate.filter(~F.col("ok")).select("response_id", "reason").limit(5).collect()
    if failed:
        shown = ", ".join(f"{r.response_id}: {r.reason}" for r in failed)
        raise RuntimeError(f"API responses failed the status gate ({shown})")


def parse_report(responses: DataFrame) -> DataFrame:
    """Per response with a body: whether it is one valid JSON value, its top-level
    type, the length of the array under the endpoint's key and the ``total`` member."""
    checked = (responses.filter(F.col("body").isNotNull())
               .select("response_id", check_json("body", "endpoint").alias("c")))
    return checked.select("response_id", "c.valid", "c.top_type", "c.n_records", "c.total")


def landed_documents(responses: DataFrame) -> DataFrame:
    """Documents that pass the status gate and parse, re-written in the landed form
    with their UTF-8 size."""
    gate = status_gate(responses).filter("ok").select("response_id")
    docs = (responses.join(gate, "response_id", "left_semi")
            .filter(F.col("body").isNotNull())
            .select("response_id", "endpoint", "fetched_ts", landed_form("body").alias("landed_text"))
            .filter(F.col("landed_text").isNotNull()))
    return docs.withColumn("size_bytes", F.octet_length("landed_text").cast("bigint"))


def good_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Responses with status 200 whose body is exactly one JSON object."""
    df = responses.filter((F.col("status") == 200) & F.col("body").isNotNull())
    if endpoint is not None:
        df = df.filter(F.col("endpoint") == endpoint)
    c = check_json("body", "endpoint")
    return df.withColumn("_check", c).filter(F.col("_check.valid") & (F.col("_check.top_type") == "object")).drop("_check")


def _records(good: DataFrame, key: str, record_schema: str) -> DataFrame:
    """One row per element of array member ``key`` of each good body, with the
    response's id and fetch time."""
    doc = F.from_json("body", f"{key} ARRAY<STRUCT<{record_schema}>>")
    return (good.select("response_id", "fetched_ts", F.explode(doc[key]).alias("r"))
                .select("response_id", "fetched_ts", "r.*"))


def product_records(responses: DataFrame) -> DataFrame:
    """Flattened product records: one row per record per good response."""
    r = _records(good_responses(responses, "products"), "products", PRODUCT_RECORD)
    return r.select(
        "response_id", "fetched_ts",
        F.col("id").alias("product_id"), "title", "category", "brand",
        F.col("price").cast(PRICE).alias("price"), "stock", "tags",
        F.col("dimensions.width").alias("dim_width"),
        F.col("dimensions.height").alias("dim_height"),
        F.col("dimensions.depth").alias("dim_depth"),
        F.coalesce(F.size("reviews"), F.lit(0)).cast("int").alias("n_reviews"),
    )


def user_records(responses: DataFrame) -> DataFrame:
    """Flattened user records: one row per record per good response."""
    r = _records(good_responses(responses, "users"), "users", USER_RECORD)
    return r.select(
        "response_id", "fetched_ts",
        F.col("id").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "age", "email",
        F.col("address.city").alias("city"), F.col("address.state").alias("state"),
        F.col("address.postalCode").alias("postal_code"),
        F.col("company.name").alias("company_name"),
    )


def latest_records(records: DataFrame, key: str, fields: list[str], seen: bool = False) -> DataFrame:
    """One row per ``key``: the record of the latest fetch (then the greatest
    response id). A single aggregation with ``max_by``, combined map-side, so a
    record fetched on many days never needs a sort of its whole history."""
    order = F.struct("fetched_ts", "response_id")
    aggs = [F.max_by(F.struct(*fields), order).alias("_latest")]
    if seen:
        aggs += [F.min("fetched_ts").alias("first_seen"), F.max("fetched_ts").alias("last_seen")]
    out = records.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_latest.{f}").alias(f) for f in fields]
    if seen:
        cols += ["first_seen", "last_seen"]
    return out.select(*cols)


def price_history(products: DataFrame) -> DataFrame:
    """Slowly changing price periods per product.

    Observations are (product, fetch time, price); at one fetch time the greatest
    response id wins. Consecutive observations with the same price form a period;
    ``valid_to`` is the next period's start. Windows are partitioned by product, so a
    product's history (one row per fetch) is the largest unit in one task.
    """
    obs = (products.groupBy("product_id", "fetched_ts")
           .agg(F.max_by("price", "response_id").alias("price")))
    by_time = Window.partitionBy("product_id").orderBy("fetched_ts")
    starts = (obs.withColumn("_prev", F.lag("price").over(by_time))
                 .withColumn("_first", F.row_number().over(by_time) == 1)
                 .filter(F.col("_first") | ~F.col("price").eqNullSafe(F.col("_prev"))))
    periods = starts.select("product_id", F.col("fetched_ts").alias("valid_from"), "price")
    valid_to = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return (periods.withColumn("valid_to", valid_to)
                   .select("product_id", "valid_from", "valid_to", "price",
                           F.col("valid_to").isNull().alias("is_current")))


def field_inventory(responses: DataFrame) -> DataFrame:
    """Every field path that each endpoint's records delivered, with how many records
    held it, how many held a JSON null there, and the first and last fetch time.
    Paths are counted per document in the UDF, so only one row per document and
    path reaches the shuffle."""
    good = good_responses(responses)
    per_doc = (good.select("endpoint", "fetched_ts", F.explode(field_paths("body", "endpoint")).alias("p"))
                   .select("endpoint", "fetched_ts", "p.path", "p.n_records", "p.n_null"))
    return (per_doc.groupBy("endpoint", "path")
            .agg(F.sum("n_records").cast("bigint").alias("n_records"),
                 F.sum("n_null").cast("bigint").alias("n_null"),
                 F.min("fetched_ts").alias("first_seen"),
                 F.max("fetched_ts").alias("last_seen")))


def price_gaps(lines: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the API price in force when it was bought, and the difference.

    ``lines`` are clean lines with their purchase time, ``links`` name the API product of a
    catalog product, ``products`` are the records of good responses. The price in force is
    that of the latest response before the purchase; records without a price don't count.
    Lines without a link or an earlier response stay, with nulls."""
    periods = price_history(products.where(F.col("price").isNotNull())).select(
        F.col("product_id").alias("_api_id"), "valid_from", "valid_to", F.col("price").alias("api_price"))
    in_force = (F.col("api_product_id") == F.col("_api_id")) & (F.col("purchase_ts") >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col("purchase_ts") < F.col("valid_to")))
    priced = lines.join(links.select("product_id", "api_product_id"), "product_id", "left").join(periods, in_force, "left")
    return priced.select("order_id", "line_no", "product_id", "merchant_id", "purchase_ts", F.col("price").cast(TOTAL).alias("price"),
                         "api_product_id", "api_price", (F.col("price") - F.col("api_price")).cast(TOTAL).alias("price_gap"))
