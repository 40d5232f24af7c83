"""Places of zip codes and distances between them."""

import pytest
from pyspark.sql import functions as F

from strata.operators.distances import distance_km, zip_places


def test_a_zip_lies_in_the_middle_of_its_records(spark):
    """Made-up records; one of them is far off."""
    records = [("00001", 1.0, 10.0), ("00001", 2.0, 11.0), ("00001", 80.0, -100.0), ("00002", 1.0, 4.0), ("00002", 2.0, 5.0), (None, 0.0, 0.0)]
    found = zip_places(spark.createDataFrame(records, "zip_prefix string, latitude double, longitude double")).collect()
    assert {tuple(r) for r in found} == {("00001", 2.0, 10.0), ("00002", 1.5, 4.5)}


def test_distances_along_the_sphere(spark):
    km = lambda *x: distance_km(*map(F.lit, x))
    row = spark.range(1).select(km(0.0, 0.0, 0.0, 90.0), km(-30.0, 20.0, -30.0, 20.0), km(90.0, 0.0, -90.0, 50.0), km(0.0, 179.0, 0.0, -179.0)).first()
    quarter = 6371 * 3.141592653589793 / 2
    assert tuple(row) == pytest.approx((quarter, 0, 2 * quarter, quarter / 45))
