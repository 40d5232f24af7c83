"""How far goods travel, from map records of zip codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.operators import entities as E
from strata.operators import orders as O

EARTH_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000.0


def zip_places(records: DataFrame) -> DataFrame:
    """(zip_prefix, latitude, longitude), one row per zip: the medians of its map records
    (zip_prefix, latitude, longitude), which a few misplaced ones don't move. Records
    without a zip are left out. Equal coordinates of a zip are held once, with their count."""
    middle = lambda c: F.percentile(c, F.lit(0.5)).alias(c)
    return records.where("zip_prefix IS NOT NULL").groupBy("zip_prefix").agg(middle("latitude"), middle("longitude"))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """The way between two points (degrees) along the earth's surface, taken as a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    return 2 * EARTH_KM * F.asin(F.sqrt(half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)))


def freight_by_distance(lines: DataFrame, latest: DataFrame, shoppers: DataFrame, merchants: DataFrame, records: DataFrame, band_km: int = 100) -> DataFrame:
    """Clean lines by the distance from merchant to shopper, in bands of ``band_km``: how many,
    their mean freight and the mean days to delivery of those delivered. ``km_from`` is a
    band's lower end; it is null for lines with a zip that is missing or not on the map.

    Lines are summed up by pairs of zips first, so places join sums, not lines.
    """
    sold = O.priced_lines(lines).join(latest.select("order_id", "shopper_id", "purchase_ts", "delivered_ts"), "order_id")
    sold = (sold.join(E.clean_shoppers(shoppers).select("shopper_id", F.col("zip_prefix").alias("to_zip")), "shopper_id", "left")
            .join(E.clean_merchants(merchants).select("merchant_id", F.col("zip_prefix").alias("from_zip")), "merchant_id", "left"))
    taken = F.timestamp_diff("MICROSECOND", F.col("purchase_ts"), F.col("delivered_ts")).cast("decimal(18,0)")  # whole numbers: sums don't depend on the order
    pairs = sold.groupBy("from_zip", "to_zip").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freight").alias("freight"),
        F.count("delivered_ts").alias("n_delivered"), F.sum(taken).alias("taken"))
    places = zip_places(records)
    for end in ("from", "to"):
        pairs = pairs.join(places.toDF(f"{end}_zip", f"{end}_lat", f"{end}_lng"), f"{end}_zip", "left")
    km = distance_km(*(F.col(c) for c in ("from_lat", "from_lng", "to_lat", "to_lng")))
    return (pairs.groupBy((F.floor(km / band_km) * band_km).cast("int").alias("km_from"))
            .agg(F.sum("n").alias("n_lines"), (F.sum("freight").cast("double") / F.sum("n")).alias("mean_freight"),
                 F.try_divide(F.sum("taken").cast("double") / MICROS_PER_DAY, F.sum("n_delivered")).alias("mean_days")))
