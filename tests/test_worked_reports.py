"""Reports on a few rows whose results are worked out by hand from what each report promises."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.plans import geography as geo
from hearth.plans import history as hist
from hearth.plans import reports as rep
from hearth.plans import survey as sv
from hearth.plans import valuation as val
from hearth.plans.publish import ingest_history, read_quarantine
from hearth.sources import schemas

JAN, FEB, MAR = dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)
NAN = float("nan")


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want: list[tuple]) -> None:
    got, want = rows(df), sorted(want, key=repr)
    assert len(got) == len(want), got
    for g, w in zip(got, want, strict=True):
        assert g == tuple(pytest.approx(x) if isinstance(x, float) else x for x in w)


@pytest.fixture(scope="module")
def export(spark):
    """(history, regions, indicators): one sound series, repeats, a revision, and rows that break two rules at once."""
    history = spark.createDataFrame([
        ("ZSFH", "1", JAN, 10.0), ("ZSFH", "1", JAN, 10.0), ("ZSFH", "1", JAN, 11.0), ("ZSFH", "404", JAN, 5.0), ("ZSFH", "404", JAN, 5.0),
        ("ZOLD", "404", None, None), ("ZOLD", "404", JAN, NAN), ("ZOLD", "404", FEB, 5.0)], schemas.VALUE_HISTORY)
    regions = spark.createDataFrame([("1", "zip", "00101; MA"), ("01", "zip", "00102; MA")], schemas.REGION_CATALOG)
    indicators = spark.createDataFrame([("ZSFH", " Homes ", "home"), ("NONE", "Never sent", "home")], schemas.INDICATOR_CATALOG)
    return history, regions, indicators


def test_ingest_quarantines_by_the_first_failed_rule(spark, export, tmp_path):
    for name, table in zip(("value_history", "region_catalog", "indicator_catalog"), export, strict=True):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    same(ingest_history(spark, str(tmp_path)), [("ZSFH", "1", JAN, 10.0), ("ZSFH", "1", JAN, 11.0)])
    reasons = read_quarantine(spark, str(tmp_path)).groupBy("reason").count()
    same(reasons, [("null date", 1), ("missing value", 1), ("unknown indicator", 1), ("unknown region", 2)])


def test_history_quality_report(export):
    same(hist.history_quality_report(*export), [("ZSFH", 5, 2, 1, 0, 0, 2, True), ("ZOLD", 3, 0, 0, 2, 1, 3, False)])


def test_indicator_coverage(export):
    same(hist.indicator_coverage(*export), [
        ("ZSFH", "zip", "Homes", 1, 3, JAN, JAN), ("ZSFH", None, "Homes", 1, 2, JAN, JAN), ("ZOLD", None, None, 1, 3, JAN, FEB),
        ("NONE", None, "Never sent", 0, 0, None, None)])


def test_price_to_rent_ratio(spark):
    history = spark.createDataFrame([
        ("ZALH", "1", dt.date(2020, 1, 10), 100.0), ("ZALH", "1", JAN, 240.0), ("RNTA", "1", dt.date(2020, 1, 15), 2.0),
        ("ZALH", "1", FEB, 240.0), ("RNTA", "1", FEB, 0.0), ("ZALH", "1", MAR, 240.0), ("ZALH", "2", JAN, 1.0), ("RNTA", "2", JAN, None)],
        schemas.VALUE_HISTORY)
    same(hist.price_to_rent_ratio(history), [("1", dt.date(2020, 1, 1), 240.0, 2.0, 10.0), ("1", dt.date(2020, 2, 1), 240.0, 0.0, None)])


def test_weekly_series_monthly(spark):
    indicators = spark.createDataFrame([("W1", "Inventory (WEEKLY)", ""), ("M1", "Monthly", "")], schemas.INDICATOR_CATALOG)
    history = spark.createDataFrame([
        ("W1", "1", dt.date(2020, 1, 18), 7.0), ("W1", "1", dt.date(2020, 1, 25), 100.0), ("W1", "1", dt.date(2020, 2, 29), None),
        ("W1", "1", dt.date(2020, 3, 28), 110.0), ("M1", "1", JAN, 1.0)], schemas.VALUE_HISTORY)
    same(hist.weekly_series_monthly(history, indicators), [
        ("W1", "1", dt.date(2020, 1, 25), 100.0, None, None), ("W1", "1", dt.date(2020, 2, 29), None, 0.0, None),
        ("W1", "1", dt.date(2020, 3, 28), 110.0, 0.1, None)])


def test_region_panel_keeps_the_latest_row_inside_its_range(spark):
    history = spark.createDataFrame([
        ("A", "1", dt.date(2025, 1, 1), 1.0), ("A", "1", dt.date(2025, 1, 20), 2.0), ("B", "9", JAN, 3.0), ("B", "404", JAN, 4.0), ("B", "9", None, 5.0)],
        schemas.VALUE_HISTORY)
    regions = spark.createDataFrame([("1", "zip", "00101; MA; Elm County; Ashby"), ("9", "state", "NH")], schemas.REGION_CATALOG)
    same(hist.region_panel(history, geo.parse_regions(regions)).select("indicator_id", "region_id", "date", "value", "region_type", "zip_code", "state"), [
        ("A", "1", dt.date(2025, 1, 1), 1.0, "zip", "00101", "MA"), ("B", "9", JAN, 3.0, "state", None, "NH")])


def test_crosswalk_quality(spark):
    links = [("00101", "25001", 0.6, 2), ("00101", "25003", 0.4, 2), ("00202", "25001", 0.5, 2), ("00202", "25009", 0.5, 2), ("00303", "25001", None, 2),
             ("00404", "25003", 0.5, 2), ("00101", "99999", 1.0, 3), ("00202", "777", 1.0, 3), ("00101", "25001", 1.0, 4)]
    crosswalk = spark.createDataFrame([(z, g, None, None, None, r, "", "MA", t) for z, g, r, t in links], schemas.ZIP_CROSSWALK)
    counties = spark.createDataFrame([("MA", "25", "001", "Elm", ""), ("MA", "25", "003", "Oak", "")], schemas.COUNTY_CODES)
    metros = spark.createDataFrame([("100", *[None] * 11)], schemas.CBSA_COUNTIES)
    same(geo.crosswalk_quality(crosswalk, counties, metros), [(2, 4, 6, 1, 1, 1, 1), (3, 2, 2, 0, 0, 0, 1), (4, 1, 1, 0, 0, 0, 1)])


def test_geography_gaps(spark):
    table = spark.createDataFrame([
        ("1", "00101", "MA", "Elm", None, 1), ("2", "00102", "MA", None, "Elmton", None), (None, "00103", "MA", None, None, None), ("3", None, None, None, None, None)],
        "region_id string, zip_code string, state string, county string, metro string, RUCA1 int")
    same(geo.geography_gaps(table), [("MA", 2, 0, 1, 1, 1, 1), (None, 1, 1, 1, 1, 1, 0)])


def _survey(spark, schema, areas: list[tuple]):
    """Rows of ``(area, vintage, estimates)``; a single estimate stands for all of them."""
    estimates = [f.name for f in schema.fields if f.name.startswith("B") and f.name.endswith("E")]
    cells = [dict(zip(estimates, e if isinstance(e, list) else [e] * len(estimates), strict=True)) | {"NAME": n, "vintage": v} for n, v, e in areas]
    return spark.createDataFrame([tuple(c.get(name) for name in schema.names) for c in cells], schema)


@pytest.fixture(scope="module")
def survey(spark):
    odd = [" 12 ", "-", "1e3", "-666666666", "0", "0", "0", None]
    return (_survey(spark, schemas.ACS_VACANCY, [("ZCTA5 00101", 2021, odd), ("ZCTA5 00303", 2017, "0")]),
            _survey(spark, schemas.ACS_TENURE, [("ZCTA5 00202", 2017, "1"), ("ZCTA5 00303", 2017, "0")]))


def test_survey_table(survey):
    same(sv.survey_table(*survey), [
        ("00101", 2021, dt.date(2021, 12, 31), 12.0, None, None, -666666666.0, 0.0, 0.0, 0.0, None, *[None] * 23),
        ("00202", 2017, dt.date(2017, 12, 31), *[None] * 8, *[1.0] * 23), ("00303", 2017, dt.date(2017, 12, 31), *[0.0] * 31)])


def test_survey_quality_report(survey):
    same(sv.survey_quality_report(*survey), [(2021, 1, 3, 0, 1, 0), (2017, 2, 0, 1, 0, 1)])


def test_units_by_state_vintage(spark):
    units = spark.createDataFrame([("00101", 2021, 3.0, None), ("00102", 2021, 4.0, None), ("00103", 2021, None, None), ("00999", 2021, 9.0, 9.0)],
                                  "zip_code string, vintage int, units_sf double, units_mf double")
    home = spark.createDataFrame([("00101", "MA"), ("00102", "MA"), ("00103", "NH")], "zip string, state string")
    same(sv.units_by_state_vintage(units, home), [("MA", 2021, 7.0, None, 2, 0), ("NH", 2021, None, None, 1, 1)])


def test_state_wealth_real(spark):
    panel = spark.createDataFrame([
        ("ZSFH", "00101", "MA", JAN, 200.0, 3.0, 5.0), ("ZCON", "00101", "MA", JAN, 100.0, 3.0, 5.0), ("ZCON", "00102", "MA", JAN, 100.0, 3.0, None),
        ("ZSFH", "00103", "MA", JAN, None, 3.0, 5.0), ("ZSFH", "00104", None, JAN, 200.0, 3.0, 5.0)],
        "indicator_id string, zip_code string, state string, date date, value double, units_sf double, units_mf double")
    index = spark.createDataFrame([(dt.date(2020, 1, 1), 100.0), (dt.date(2020, 2, 1), 50.0)], "date date, index double")
    same(val.state_wealth_real(panel, index), [("MA", JAN, 1200.0, 1000.0, 2200.0, 2)])


@pytest.fixture(scope="module")
def stock(spark):
    return spark.createDataFrame([
        ("MA", "Elm", "Elmton", 7, "North", 1, "observed", 5.0, 0.0), ("MA", None, None, None, "North", None, "county", 0.0, 7.0),
        (None, "Elm", "Elmton", 3, None, 1, "observed", 4.0, 0.0), ("PR", "Sol", None, None, None, None, "state", 0.0, 0.0)],
        "state string, county string, metro string, size_rank int, region string, RUCA1 int, imputed_from string, avm_sf double, avm_mf double").withColumn(
        "avm_tot", F.col("avm_sf") + F.col("avm_mf")).withColumn("date", F.lit(JAN))


def test_shares_and_totals(stock):
    same(rep.wealth_rollup(stock), [
        ("state", JAN, "MA", None, None, 5.0, 7.0, 12.0, 2), ("state", JAN, "PR", None, None, 0.0, 0.0, 0.0, 1), ("county", JAN, "MA", "Elm", None, 5.0, 0.0, 5.0, 1),
        ("county", JAN, "PR", "Sol", None, 0.0, 0.0, 0.0, 1), ("metro", JAN, None, None, "Elmton", 9.0, 0.0, 9.0, 2)])
    same(rep.property_type_wealth_share(stock), [("MA", JAN, 5.0, 7.0, 5 / 12), ("PR", JAN, 0.0, 0.0, None)])
    same(rep.division_wealth_month(stock), [("North", JAN, 12.0, 0.75)])
    same(rep.rurality_wealth_month(stock), [(JAN, 1, 9.0, 9 / 16), (JAN, None, 7.0, 7 / 16)])
    same(rep.metro_wealth_growth(stock), [("Elmton", JAN, 3, 9.0, None)])
    same(rep.imputation_share(stock), [("MA", JAN, 1, 1, 0, 0.5, 7 / 12), ("PR", JAN, 0, 0, 1, 1.0, None)])


def test_growth_counts_rows_and_skips_zero_bases(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(0, 28, 2)]  # every other month: rows count, not months
    states = spark.createDataFrame([("state", "MA", d, 10.0 * i) for i, d in enumerate(months)], "level string, state string, date date, avm_tot double")
    got = {r.date: (r.mom_change, r.yoy_change) for r in rep.state_wealth_growth(states).collect()}
    assert [got[months[i]] for i in (0, 1, 2, 12, 13)] == [(None, None), (None, None), (1.0, None), (pytest.approx(12 / 11 - 1), None), (pytest.approx(13 / 12 - 1), 12.0)]


def test_top_ten_with_ties(spark):
    zips = spark.createDataFrame([(JAN, f"{z:05d}", 5.0 if z else 9.0) for z in reversed(range(12))] + [(JAN, None, 99.0), (JAN, "00050", None), (FEB, "00001", 1.0)],
                                 "date date, zip_code string, sum_tot double")
    want = [(JAN, z + 1, f"{z:05d}", 5.0 if z else 9.0) for z in range(10)] + [(FEB, 1, "00001", 1.0)]
    same(rep.top_zip_wealth(zips), want)
    same(rep.top_zip_growth(zips.withColumnRenamed("sum_tot", "YoY_change_AVM_tot")), want)
