"""Hand-computed cases for the operators and formulas, on small rows built here.

All names, places and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hearth.functions.names import ColumnNameCollision, safe_name, sanitize_columns
from hearth.operators.asof import asof_nearest
from hearth.operators.dedup import latest_per_period
from hearth.operators.grid import complete_grid, missing_cells
from hearth.operators.growth import row_lag_growth
from hearth.plans import geography as geo
from hearth.plans import survey as sv
from hearth.plans import valuation as val
from hearth.plans import warehouse as wh

D = dt.date


def _survey_row(zip_code="01001", vintage=2021, v=(0,) * 8, t=(0,) * 23):
    row = {"zip_code": zip_code, "vintage": vintage, "date": D(vintage, 12, 31)}
    row.update({f"v{i + 1}": (None if x is None else float(x)) for i, x in enumerate(v)})
    row.update({f"t{i + 1}": (None if x is None else float(x)) for i, x in enumerate(t)})
    return row


def _survey_df(spark, rows):
    schema = "zip_code string, vintage int, date date, " + ", ".join(
        [f"v{i} double" for i in range(1, 9)] + [f"t{i} double" for i in range(1, 24)]
    )
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def test_own_use_units_worked_example(spark):
    # own_sf 600 (t3 + t4), own_mf 200 (t5..t10), rent_sf 100 (t14 + t15), rent_mf 100 (t16..t21)
    t = [0] * 23
    t[2], t[3] = 400, 200
    t[4] = 200
    t[13] = 100
    t[15] = 100
    v = [0, 0, 0, 10, 10, 30, 5, 15]
    survey = _survey_df(spark, [_survey_row(v=v, t=t)])
    shares = sv.tenure_shares(sv.structure_counts(survey)).first()
    assert shares.p_own == pytest.approx(0.8) and shares.p_sf == pytest.approx(0.7)
    units = sv.own_use_units(survey).first()
    assert units.units_sf == pytest.approx(642) and units.units_mf == pytest.approx(218)


def test_all_zero_area_has_null_shares_and_units(spark):
    survey = _survey_df(spark, [_survey_row()])
    shares = sv.tenure_shares(sv.structure_counts(survey)).first()
    assert shares.p_own is None and shares.p_sf is None
    units = sv.own_use_units(survey).first()
    assert units.units_sf is None and units.units_mf is None


def test_value_stock_worked_example(spark):
    rows = [
        Row(indicator_id="ZSFH", value=300_000.0, index=120.0, units_sf=642.0, units_mf=218.0),
        Row(indicator_id="ZCON", value=180_000.0, index=120.0, units_sf=642.0, units_mf=218.0),
    ]
    df = spark.createDataFrame(rows).withColumn("value_inf_adj", F.col("value") / (F.col("index") / 100))
    out = {r.indicator_id: r for r in val.value_stock(df).collect()}
    assert out["ZSFH"].value_inf_adj == pytest.approx(250_000)
    assert out["ZSFH"].avm_sf == pytest.approx(160_500_000) and out["ZSFH"].avm_mf == 0
    assert out["ZSFH"].units_mf is None
    assert out["ZCON"].avm_mf == pytest.approx(32_700_000) and out["ZCON"].avm_sf == 0
    assert out["ZCON"].avm_tot == pytest.approx(32_700_000) and out["ZCON"].units_sf is None


def test_parse_zip_region_strings(spark):
    regions = [
        ("1", "zip", "01001; MA; Northfield; Elm County; Ashby", ("01001", "MA", "Northfield", "Elm County", "Ashby")),
        ("2", "zip", "01002; MA; Elm County; Birch", ("01002", "MA", None, "Elm County", "Birch")),
        ("3", "zip", "01003; MA; Northfield; Elm County", ("01003", "MA", "Northfield", "Elm County", "Elm County")),
        ("4", "zip", "70001; LA; Oak Parish", ("70001", "LA", None, None, None)),
        ("5", "zip", "01004", ("01004", None, None, None, None)),
        ("6", "zip", "Unassigned;  ma ; Birch County ", (None, None, None, "Birch County", None)),
        ("7", "zip", "123456; TX", ("12345", "TX", None, None, None)),
    ]
    df = spark.createDataFrame([(r[0], r[1], r[2]) for r in regions], "region_id string, region_type string, region string")
    got = {r.region_id: (r.zip_code, r.state, r.metro, r.county, r.city) for r in geo.parse_regions(df).collect()}
    for region_id, _, _, want in regions:
        assert got[region_id] == want, region_id


def test_parse_other_region_types(spark):
    df = spark.createDataFrame(
        [("s", "state", "CA"), ("m1", "metro", "Alder, MA; MA"), ("m2", "metro", "Alder"), ("c", "city", "X; CA")],
        "region_id string, region_type string, region string",
    )
    got = {r.region_id: (r.zip_code, r.state, r.metro, r.county, r.city) for r in geo.parse_regions(df).collect()}
    assert got["s"] == (None, "CA", None, None, None)
    assert got["m1"] == (None, "MA", "Alder, MA", None, None)
    assert got["m2"] == (None, None, "Alder", None, None)
    assert got["c"] == (None, None, None, None, None)


def test_nearest_vintage(spark):
    units = spark.createDataFrame(
        [("z", D(y, 12, 31), float(y)) for y in (2013, 2017, 2021)], "zip_code string, date date, units double"
    )
    dates = [D(1996, 1, 31), D(2015, 12, 31), D(2016, 1, 31), D(2019, 12, 31), D(2020, 1, 31)]
    panel = spark.createDataFrame([("z", d) for d in dates] + [("unknown", D(2015, 1, 31))], "zip_code string, date date")
    out = asof_nearest(panel, units, on="date", values=["units"], by=["zip_code"]).collect()
    got = {(r.zip_code, r.date): r.units for r in out}
    assert got[("z", D(1996, 1, 31))] == 2013 and got[("z", D(2015, 12, 31))] == 2013
    assert got[("z", D(2016, 1, 31))] == 2017 and got[("z", D(2019, 12, 31))] == 2017
    assert got[("z", D(2020, 1, 31))] == 2021
    assert got[("unknown", D(2015, 1, 31))] is None
    assert len(out) == 6


def test_nearest_tie_goes_to_earlier_row(spark):
    right = spark.createDataFrame([(0, "a"), (10, "b")], "t long, tag string")
    left = spark.createDataFrame([(5,), (6,), (-3,), (40,)], "t long")
    got = {r.t: r.tag for r in asof_nearest(left, right, on="t", values=["tag"]).collect()}
    assert got == {5: "a", 6: "b", -3: "a", 40: "b"}


def test_nearest_index_looks_ahead(spark):
    series = spark.createDataFrame([(D(2020, 1, 1), 100.0), (D(2020, 2, 1), 120.0)], "date date, index double")
    panel = spark.createDataFrame([(D(2020, 1, 31), 300_000.0), (None, 1.0)], "date date, value double")
    out = val.deflate(panel, series).collect()
    dated = [r for r in out if r.date is not None][0]
    assert dated.chained_dollar_index == pytest.approx(1.2) and dated.value_inf_adj == pytest.approx(250_000)
    undated = [r for r in out if r.date is None][0]
    assert undated.chained_dollar_index is None and undated.value_inf_adj is None


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    right_rows = []
    for key in "abc":
        for t in rng.sample(range(0, 200), 6):
            right_rows.append((key, t, f"{key}{t}"))
    left_rows = [(rng.choice("abcd"), rng.randrange(-20, 220)) for _ in range(300)]
    right = spark.createDataFrame(right_rows, "k string, t long, tag string")
    left = spark.createDataFrame(left_rows, "k string, t long")
    got = sorted((r.k, r.t, r.tag) for r in asof_nearest(left, right, on="t", values=["tag"], by=["k"]).collect())

    def brute(k, t):
        cands = sorted((abs(rt - t), rt, tag) for rk, rt, tag in right_rows if rk == k)
        return cands[0][2] if cands else None

    assert got == sorted((k, t, brute(k, t)) for k, t in left_rows)


def test_month_end_rule(spark):
    rows = [
        ("I", "R", D(2020, 1, 15), 1.0),
        ("I", "R", D(2020, 1, 31), 2.0),
        ("I", "R", D(2020, 1, 31), 5.0),
        ("I", "R", D(2020, 1, 31), None),
        ("I", "R", D(2020, 2, 25), float("nan")),
        ("I", "R", D(2020, 2, 10), 7.0),
        ("I", "R", None, 9.0),
        ("I", "R", D(2020, 3, 31), None),
    ]
    df = spark.createDataFrame(rows, "indicator_id string, region_id string, date date, value double")
    got = sorted(tuple(r) for r in latest_per_period(df, ["indicator_id", "region_id"], "date", "value").collect())
    assert got == [("I", "R", D(2020, 1, 31), 5.0), ("I", "R", D(2020, 2, 25), None), ("I", "R", D(2020, 3, 31), None)]


def test_row_growth_carries_values_forward(spark):
    values = [1.0, None, 2.0, 0.0, 0.0, 3.0]
    df = spark.createDataFrame([("r", i, v) for i, v in enumerate(values)], "k string, i int, v double")
    out = row_lag_growth(df, ["k"], [F.col("i")], "v", {"g": 1}).orderBy("i").collect()
    assert [r.g for r in out] == [None, 0.0, 1.0, -1.0, None, None]
    assert [r.v for r in out] == values


def test_aggregate_growth_numerators(spark):
    zw = spark.createDataFrame(
        [("z", dt.datetime(2020, 1, 1), 100.0, 50.0, 150.0), ("z", dt.datetime(2020, 2, 1), 110.0, 60.0, 170.0)],
        "zip_code string, date timestamp_ntz, sum_sf double, sum_mf double, sum_tot double",
    )
    new = wh.aggregate_growth(zw).orderBy("date").collect()[1]
    assert (new.MoM_change_AVM_sf, new.MoM_change_AVM_mf) == (pytest.approx(0.1), pytest.approx(0.2))
    assert new.MoM_change_AVM_tot == pytest.approx(170 / 150 - 1)
    legacy = wh.aggregate_growth(zw, legacy_numerator=True).orderBy("date").collect()[1]
    assert legacy.MoM_change_AVM_mf == pytest.approx(1.2) and legacy.MoM_change_AVM_tot == pytest.approx(-0.2667, abs=1e-4)


def test_imputation_worked_example(spark):
    cols = "indicator_id string, region_id string, date date, value double, metro string, metro_state string, " \
           "region_type string, size_rank int, zip_code string, state string, county string, city string, " \
           "RUCA1 int, units_sf double, units_mf double"
    d1, d0 = D(2020, 1, 31), D(2019, 12, 31)

    def row(zip_code, date, value, state, county):
        return ("ZSFH", "r" + zip_code, date, value, None, None, "zip", None, zip_code, state, county, None, 1, 1.0, 1.0)

    panel = spark.createDataFrame([
        row("a1", d1, 100.0, "X", "A"), row("a2", d1, 200.0, "X", "A"), row("b1", d1, 600.0, "X", "B"),
        row("a3", d0, 1.0, "X", "A"), row("c1", d0, 1.0, "X", "C"), row("n1", d0, 1.0, "X", None),
        row("y1", d0, 1.0, "Y", "A"), row("s0", d0, 1.0, None, "A"),
    ], cols)
    out = val.impute_panel(panel).where(F.col("date") == d1).collect()
    got = {r.zip_code: (r.value, r.imputed_from) for r in out}
    assert got["a1"] == (100.0, "observed") and got["b1"] == (600.0, "observed")
    assert got["a3"] == (150.0, "county")
    assert got["c1"] == (300.0, "state") and got["n1"] == (300.0, "state")
    assert "y1" not in got and "s0" not in got
    filled = [r for r in out if r.zip_code == "a3"][0]
    assert filled.region_id == "ra3" and filled.state == "X"


def test_dominant_crosswalk_row(spark):
    rows = [("z", "g1", 0.7), ("z", "g2", 0.3), ("z", "g0", None), ("y", "g9", 0.5), ("y", "g3", 0.5),
            ("x", "g5", None), ("x", "g4", None)]
    df = spark.createDataFrame(
        [(z, g, "ST", r, 2) for z, g, r in rows], "zip string, geoid string, state string, tot_ratio double, xwalk_type int"
    )
    got = {r.zip: r.geoid for r in geo.zip_dominant(df, 2).collect()}
    assert got == {"z": "g1", "y": "g3", "x": "g4"}


def test_metro_stems(spark):
    dominant = spark.createDataFrame([("00001", "100", "MA"), ("00002", "200", "MA")], "zip string, geoid string, state string")
    names = spark.createDataFrame([("100", "Alder-Birch, MA"), ("200", "Cedar, MA")], "cbsa_code string, cbsa_title string")
    metro_map = spark.createDataFrame(
        [(1, 5, "Alder, MA", "msa", "MA", "['MA']"), (2, 6, "Alder-Birch, MA", "msa", "MA", '["MA"]'),
         (3, 0, "United States", "country", None, "[]")],
        "RegionID long, SizeRank int, RegionName string, RegionType string, StateName string, MSAStateName string",
    )
    out = geo.metro_matches(dominant, names, geo.top_metros(metro_map)).collect()
    matched = {(r.zip, r.metro) for r in out if r.zip is not None and r.metro is not None}
    assert matched == {("00001", "Alder, MA")}
    assert any(r.metro == "Alder-Birch, MA" and r.zip is None for r in out)
    assert any(r.metro == "United States" and r.zip is None for r in out)
    assert any(r.zip == "00002" and r.metro is None for r in out)


def test_safe_names():
    assert safe_name("YoY % change") == "YoY___change"
    assert safe_name("Total estimated single-family owner-occupied") == "Total_estimated_single_family_owner_occupied"


def test_name_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ColumnNameCollision):
        sanitize_columns(df)


def test_division_lookup_trims_and_misses_territories(spark):
    lookup = spark.createDataFrame([("NC", " South Atlantic"), ("OR", "Pacific ")], "state string, region string")
    df = spark.createDataFrame([("NC",), ("OR",), ("PR",), (None,)], "state string")
    got = {r.state: r.region for r in val.attach_division(df, lookup).collect()}
    assert got == {"NC": "South Atlantic", "OR": "Pacific", "PR": None, None: None}


def test_fill_undefined_shares_uses_weighted_vintage_mean(spark):
    full = [0] * 23
    full[0], full[2], full[13] = 100, 80, 20  # t1 = 100 occupied: own_sf 80, rent_sf 20
    empty = [0] * 23
    v = [0, 0, 0, 10, 0, 0, 0, 0]
    survey = _survey_df(spark, [_survey_row("a", t=full, v=v), _survey_row("b", t=empty, v=v)])
    plain = {r.zip_code: r for r in sv.own_use_units(survey).collect()}
    assert plain["b"].units_sf is None
    filled = {r.zip_code: r for r in sv.own_use_units(survey, fill_undefined=True).collect()}
    assert filled["b"].units_sf == pytest.approx(10.0)  # p_own 0.8, p_sf 1.0 from area a
    assert filled["a"].units_sf == pytest.approx(plain["a"].units_sf)
    shares = {r.zip_code: (r.p_own, r.p_sf) for r in sv.tenure_shares_filled(survey).collect()}
    assert shares["b"] == (pytest.approx(0.8), pytest.approx(1.0))


def test_missing_cells_are_found_without_shuffling_the_grid(spark):
    rng = random.Random(5)
    days = [D(2020, m, 28) for m in range(1, 7)]
    rows = [(rng.choice([*"abcdefgh", None]), rng.choice([*days, None]), rng.choice(["x", "y", None]), rng.choice([1.0, 3.0, None, float("nan")])) for _ in range(60)]
    panel = spark.createDataFrame(rows, "zip string, date date, kind string, value double")
    seen = defaultdict(list)
    for z, d, k, v in rows:
        if v and v == v and None not in (z, d, k):
            seen[d, k, z].append(v)
    grid = [(d, k, z) for d in {r[1] for r in rows} - {None} for k in ("x", "y") for z in {r[0] for r in rows} - {None}]
    got = complete_grid(panel, ["date", "kind"], "zip", "value")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*c, len(seen[c]), sum(seen[c]) / len(seen[c]) if seen[c] else None) for c in grid), key=str)
    absent = missing_cells(panel, ["date", "kind"], "zip", F.col("value") > 0)
    plan = absent._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan.split("REPARTITION_BY_NUM")[0] and "SortMergeJoin" not in plan  # cells arise after the last shuffle
    assert missing_cells(panel.limit(0), ["date", "kind"], "zip", F.lit(True)).count() == 0
