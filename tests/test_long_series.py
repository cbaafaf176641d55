"""The as-of join of long series, and sums that do not depend on the order of addition."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from hearth.functions.numeric import exact_sum
from hearth.operators.asof import asof_nearest, asof_nearest_merged
from hearth.plans.reports import wealth_rollup


@pytest.mark.parametrize("span", [None, 1, 7, 1000])
def test_merged_form_equals_the_interval_form(spark, span):
    rng = random.Random(5)

    def day():
        return dt.date(1969, 11, 1) + dt.timedelta(days=rng.randrange(120))  # on both sides of day 0

    left = [(rng.choice(["a", "b", "lonely", None]), rng.choice([day(), day(), None]), i % 50) for i in range(300)]
    keys = {(rng.choice(["a", "b", "unused", None]), day()) for _ in range(60)}
    left = spark.createDataFrame(left, "k string, date date, id int")
    right = spark.createDataFrame([(k, d, rng.choice([None, rng.random()]), str(d)) for k, d in keys], "k string, date date, x double, y string")
    want = asof_nearest(left, right, "date", ["x", "y"], by=["k"])
    got = asof_nearest_merged(left, right, "date", ["x", "y"], by=["k"], span=span)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert want.where("y is not null").count() > 100


def test_a_key_with_100_000_right_rows(spark):
    left = spark.range(100_000).select(F.lit("k").alias("k"), (F.col("id") * 10 + 5).alias("t"))
    right = spark.range(100_000).select(F.lit("k").alias("k"), (F.col("id") * 10).alias("t"), F.col("id").alias("x"))
    start = time.monotonic()
    row = asof_nearest_merged(left, right, "t", ["x"], by=["k"], span=50_000).agg(F.count("x"), F.sum(F.abs(F.col("x") * 10 + 5 - F.col("t")))).first()
    assert tuple(row) == (100_000, 0)  # ties go to the earlier row
    assert time.monotonic() - start < 60  # 10^10 pairs would take far longer


def test_totals_are_the_same_for_any_partitioning(spark):
    stock = spark.range(5000).select(
        F.lit(dt.date(2024, 1, 31)).alias("date"), F.lit("NY").alias("state"), F.lit("Kings").alias("county"), F.lit(None).cast("string").alias("metro"),
        *[(F.rand(seed) * F.pow(F.lit(10.0), F.col("id") % 12)).alias(name) for seed, name in enumerate(("avm_sf", "avm_mf", "avm_tot"))]).toPandas()
    totals = set()
    for parts in (1, 7, 200):
        rows = spark.createDataFrame(stock.sample(frac=1, random_state=parts), "date date, state string, county string, metro string, avm_sf double, avm_mf double, avm_tot double")
        totals.add(tuple(sorted(map(str, wealth_rollup(rows.repartition(parts)).collect()))))
    assert len(totals) == 1


def test_sums_of_nothing_and_of_unbounded_amounts(spark):
    rows = spark.sql("select * from values (1, 0.1D), (1, 0.2D), (1, null), (2, null), (3, double('infinity')), (3, 1D), (4, 1e25D), (4, 1e25D) as t(g, x)")
    found = {r[0]: r[1] for r in rows.groupBy("g").agg(exact_sum(F.col("x"))).collect()}
    assert found == {1: 0.3, 2: None, 3: float("inf"), 4: 2e25}
