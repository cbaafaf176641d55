"""A published valuation brought up to date equals a full valuation of the new export, and keeps the files of days that did not change."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from hearth.plans.revisions import PublishedValuation, state_revisions
from hearth.plans.stages import Scope
from hearth.sources.daily import DailyTable, day_digests, differing_days
from hearth.sources.tables import read_table
from tests.compare import diff, same_rows, spark_rows

SCOPE = Scope(start=dt.date(2021, 1, 1), end=dt.date(2023, 12, 31))


@pytest.fixture(scope="module")
def export(spark, odd_root):
    return read_table(spark, odd_root, "value_history").groupBy("indicator_id", "region_id", "date").agg(F.max("value").alias("value"))


@pytest.fixture(scope="module")
def valuation(spark, odd_root):
    return PublishedValuation(spark, odd_root, SCOPE, "updated")


@pytest.fixture(scope="module")
def first(valuation, export):
    return valuation.publish(export)


def _zip_series(valuation, version):
    """A ZIP with observed rows, and the region that reports them."""
    return valuation.table.read(version).where("imputed_from = 'observed'").groupBy("region_id", "zip_code").count().orderBy(
        F.desc("count"), "region_id").first()


@pytest.mark.parametrize("change", ["one value", "region withdrawn", "new last month"])
def test_update_equals_a_full_valuation(spark, odd_root, valuation, first, export, change):
    region = _zip_series(valuation, first)["region_id"]
    mine = F.col("region_id") == region
    revised = {  # exports altered for the test
        "one value": export.withColumn("value", F.when(mine & (F.trunc("date", "month") == "2022-03-01"), F.col("value") * 1.5).otherwise(F.col("value"))),
        "region withdrawn": export.where(~mine),
        "new last month": export.unionByName(export.where("date between '2023-10-01' and '2023-10-31'").withColumn("date", F.lit(dt.date(2023, 12, 31)))),
    }[change]
    old = valuation.table.version()
    new = valuation.update(revised)
    whole = PublishedValuation(spark, odd_root, SCOPE, "whole")
    whole.publish(revised)
    columns = whole.table.read().columns
    got, want = spark_rows(valuation.table.read(), columns), spark_rows(whole.table.read(), columns)
    assert new != old and same_rows(got, want), diff(got, want)
    if change == "one value":
        kept = valuation.table.days(new).where(F.col("written") != new).agg(F.max("date"), F.count("*")).first()
        early = valuation.table.days(new).where((F.col("written") == new) & (F.col("date") < "2022-03-01")).count()
        assert kept[1] > 0 and early == 0
        moved = state_revisions(valuation.table.read(old), valuation.table.read(new)).where("abs(ratio - 1) > 1e-9").select("month").distinct().collect()
        assert [r[0] for r in moved] == [dt.date(2022, 3, 1)]


def test_the_same_export_again_changes_nothing(valuation, export, first):
    version = valuation.update(export)
    assert valuation.update(export) == version


def test_readers_find_whole_versions_only(spark, tmp_path):
    table = DailyTable(spark, "whole_versions", str(tmp_path))
    rows = spark.range(40).select("id", F.expr("date_add(date'2024-01-01', cast(id % 4 as int))").alias("date"), F.lit(0).alias("generation"))
    table.publish(rows)
    seen, done = [], threading.Event()

    def read():
        session = spark.newSession()
        while not done.is_set():
            seen.append(tuple(session.table("whole_versions").selectExpr("count(*)", "sum(generation)").first()))

    reader = threading.Thread(target=read)
    reader.start()
    for generation in (1, 2, 3):
        table.publish(rows.withColumn("generation", F.lit(generation)), replaced=F.col("date") > "2024-01-02")
    done.set()
    reader.join()
    assert set(seen) <= {(40, 20 * g) for g in range(4)} and len(seen) > 1


def test_days_that_vanish_and_empty_tables(spark, tmp_path):
    table = DailyTable(spark, "vanishing_days", str(tmp_path))
    rows = spark.sql("select 1 as id, date'2024-01-01' as date union all select 2, date'2024-01-02'")
    first = table.publish(rows)
    table.publish(rows.where("id = 1"), replaced=F.col("date") == "2024-01-02")
    assert [r["id"] for r in table.read().collect()] == [1]
    table.publish(rows.where("false"))
    assert table.read().count() == 0 and table.read().columns == ["id", "date"]
    assert table.read(first).count() == 2


def test_digests_tell_nulls_and_repeats_apart(spark):
    def days(values):
        return day_digests(spark.createDataFrame([(dt.date(2024, 1, d), a, b) for d, a, b in values], "date date, a string, b string"))

    earlier = days([(1, "x", None), (2, "x", "y"), (2, "x", "y"), (3, "1", "2"), (3, "3", "4")])
    later = days([(1, None, "x"), (2, "z", "y"), (2, "z", "y"), (3, "3", "4"), (3, "1", "2"), (4, "1", "1")])
    assert differing_days(earlier, later) == [dt.date(2024, 1, d) for d in (1, 2, 4)]
