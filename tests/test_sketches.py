"""Approximate answers checked against brute-force counts within their stated bounds."""

import os
import random

from pyspark.sql import functions as F

from aerolayer.plans.duplicates import approx_distinct_flights_per_year, approx_top_routes
from aerolayer.plans.processing import cleaned_flights
from frames import data_dir


def test_top_routes_on_skewed_data(spark):
    rng = random.Random(7)
    # Made-up skewed cities: one pair holds a third of all rows, plus NULLs and a long tail.
    values = ["hot"] * 3000 + [None] * 500 + [f"i{rng.randint(0, 3000)}" for _ in range(5500)] + ["warm"] * 1000
    rng.shuffle(values)
    df = spark.createDataFrame([(v, v) for v in values], "nm_municipio_origem string, nm_municipio_destino string")
    got = [tuple(r) for r in approx_top_routes(df.repartition(6), 3).collect()]
    assert got == [("hot -> hot", 3000), ("warm -> warm", 1000), (None, 500)]


def test_approx_top_routes_within_bounds(spark):
    cleaned = cleaned_flights(spark, os.path.join(data_dir(), "sf0.01"))
    exact = {r[0]: r[1] for r in cleaned.groupBy(F.concat("nm_municipio_origem", F.lit(" -> "), "nm_municipio_destino")).count().collect()}
    n = sum(exact.values())
    got = [tuple(r) for r in approx_top_routes(cleaned).collect()]
    assert len({r for r, _ in got}) == len(got) <= 10
    for route, estimate in got:
        assert abs(exact[route] - estimate) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for route, count in exact.items():
        if count > tenth + 0.002 * n:
            assert route in {r for r, _ in got}


def test_approx_distinct_ids_within_two_percent(spark):
    cleaned = cleaned_flights(spark, os.path.join(data_dir(), "sf0.01"))
    got = {r[0]: (r[1], r[2]) for r in approx_distinct_flights_per_year(cleaned).collect()}
    exact = {r[0]: (r[1], r[2]) for r in cleaned.groupBy(F.col("nr_ano_referencia").try_cast("int")).agg(
        F.count(F.lit(1)), F.count_distinct("id_basica")).collect()}
    assert got.keys() == exact.keys()
    for year, (rows, distinct) in exact.items():
        assert got[year][0] == rows
        assert abs(got[year][1] - distinct) <= 0.02 * distinct
