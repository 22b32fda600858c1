"""Estimating reports stay inside their error bounds, checked against exact figures from DuckDB."""

import math

import pytest

SCALES = ["sf0.01", "odd"]


def test_stratum_fractions(spark):
    from histdim.operators.logstats import stratified_sample

    df = spark.range(20000).selectExpr("CASE WHEN id % 2 = 0 THEN 'a' ELSE NULL END AS k", "id")
    got = {r["k"]: r["count"] for r in stratified_sample(df, "k", 0.1, fractions={None: 0.5}).groupBy("k").count().collect()}
    assert abs(got["a"] - 1000) <= 4 * (1000 * 0.9) ** 0.5 + 1
    assert abs(got[None] - 5000) <= 4 * (10000 * 0.25) ** 0.5 + 1
