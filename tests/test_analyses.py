"""Worked examples of the analyses on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from hearth.plans import analyses

MONTHS = [dt.date(2024, m, 28) for m in range(1, 13)]


def test_downturns_end_when_the_peak_is_regained(spark):
    values = {"a": [100.0, 90.0, 95.0, 100.0, 80.0], "rising": [1.0, 2.0, 2.0, 3.0], "gaps": [5.0, 0.0, None, float("nan"), 4.0, 4.0, 6.0], "one": [7.0]}
    rows = [("H", region, day, value) for region, series in values.items() for day, value in zip(MONTHS, series)]
    month_end = spark.createDataFrame([*rows, ("rent", "a", MONTHS[0], 9.0), ("rent", "a", MONTHS[1], 1.0)],
                                      "indicator_id string, region_id string, date date, value double")
    catalogue = spark.createDataFrame([("H", "Home values"), ("H", "Home values"), ("rent", "Rentals")], "indicator_id string, category string")
    found = {(r["region_id"], r["peak_date"]): r for r in analyses.value_downturns(month_end, catalogue).collect()}
    assert set(found) == {("a", MONTHS[0]), ("a", MONTHS[3]), ("gaps", MONTHS[0])}
    first, second, gaps = (found[k] for k in sorted(found))
    assert (first["trough_date"], first["recovery_date"]) == (MONTHS[1], MONTHS[3]) and first["depth"] == pytest.approx(0.1)
    assert second["recovery_date"] is None and second["depth"] == pytest.approx(0.2)
    assert (gaps["trough_date"], gaps["recovery_date"]) == (MONTHS[4], MONTHS[6])


def _stock(spark, rows):
    return spark.createDataFrame(rows, "state string, zip_code string, indicator_id string, date date, avm_tot double, units_sf double, units_mf double")


def test_inequality_of_two_homes_and_of_nothing(spark):
    day = MONTHS[0]
    stock = _stock(spark, [
        ("NY", "10001", "ZSFH", day, 100.0, 1.0, None), ("NY", "10002", "ZCON", day, 300.0, None, 1.0), ("NY", "10003", "ZSFH", day, 5.0, None, None),
        ("NY", "10001", "ZSFH", dt.date(2024, 1, 2), 9.0, 1.0, None), ("CT", "06001", "ZSFH", MONTHS[1], 0.0, 2.0, None)])
    found = {(r["level"], r["state"], r["month"].month): r[3:] for r in analyses.home_value_inequality(stock).collect()}
    assert found[("state", "NY", 1)] == found[("national", None, 1)] == pytest.approx((2.0, 200.0, 0.25, 0.15))
    assert found[("state", "CT", 2)] == (2.0, 0.0, None, None) and len(found) == 4


def test_value_is_split_by_usable_shares_and_adds_up(spark):
    day = MONTHS[0]
    stock = _stock(spark, [("NY", "10001", "ZSFH", day, 60.0, 1.0, None), ("NY", "10001", "ZCON", day, 40.0, None, 1.0), ("NY", None, "ZSFH", day, 7.0, 1.0, None)])
    crosswalk = spark.createDataFrame([("10001", "36001", 0.6, 2), ("10001", "36003", 0.2, 2), ("10001", "36005", None, 2), ("10001", "36007", float("nan"), 2),
                                       ("10001", "99999", 0.0, 3)], "zip string, geoid string, tot_ratio double, xwalk_type int")
    counties = spark.createDataFrame([("36001", "B"), ("36001", "A")], "stcountyFP string, county string")
    metros = spark.createDataFrame([], "cbsa_code string, cbsa_title string")
    found = {(r["level"], r["area"]): (r["name"], round(r["avm_tot"], 9), r["zips"]) for r in
             analyses.area_value_apportioned(stock, crosswalk, counties, metros).collect()}
    assert found == {("county", "36001"): ("A", 75.0, 1), ("county", "36003"): (None, 25.0, 1), ("county", None): (None, 7.0, 0),
                     ("metro", None): (None, 107.0, 1)}


def test_margins_follow_the_vintage_of_the_units(spark):
    cells = analyses.MARGINS["ZSFH"] + analyses.MARGINS["ZCON"]
    tenure = spark.createDataFrame([("ZCTA5 10001", 2021, "30", " 40 ", *["-5", "N", None, "**", "", "1e3"]), ("ZCTA5 10001", 2013, "1", "0", *["2"] * 6)],
                                   "NAME string, vintage int, " + ", ".join(f"{c} string" for c in cells))
    margins = analyses.unit_margins(tenure.select("NAME", "vintage"), tenure, None)
    schema = "state string, zip_code string, indicator_id string, region_id string, date date, imputed_from string, value_inf_adj double, units_sf double, units_mf double, avm_tot double"
    old, new = dt.date(2012, 1, 31), dt.date(2022, 1, 31)
    stock = spark.createDataFrame([
        ("NY", "10001", "ZSFH", "r", new, "observed", 200000.0, 5.0, None, 1.0), ("NY", "10001", "ZCON", "r", new, "observed", 10.0, None, 5.0, 2.0),
        ("NY", "10001", "ZSFH", "r", old, "county", 1.0, 5.0, None, 4.0)], schema)
    found = {r["date"]: r[2:] for r in analyses.value_survey_margins(stock, stock.where("imputed_from = 'observed'"), margins).collect()}
    assert found == {new: (3.0, 10_000_000.0, 1), old: (4.0, 50.0, 0)}  # the filled row has the newest row's vintage
