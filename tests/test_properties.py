"""Brute-force and invariance checks for jobs whose result no reference SQL states."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from hearth import queries
from hearth.operators.dedup import latest_per_period
from hearth.plans.stages import HousingStages
from tests.compare import same_rows, spark_rows


def test_last_vintage_units_match_brute_force(spark, small_root):
    stages = HousingStages(spark, small_root)
    got = queries.attach_units_last_vintage(spark, small_root).toPandas()
    panel = stages.monthly_panel.toPandas()
    units = stages.own_use_units.toPandas()
    dominant = stages.zip_dominant_county.toPandas()
    counties = stages.county_names.toPandas()
    last = units[units["vintage"] == units["vintage"].max()]
    area = dominant.merge(counties, left_on="geoid", right_on="stcountyFP", how="left")[["zip", "state_x", "county"]]
    area = area.rename(columns={"zip": "zip_code", "state_x": "state"})
    per_county = (
        last.merge(area, on="zip_code", how="inner")
        .dropna(subset=["state", "county"])
        .groupby(["state", "county"], as_index=False)[["units_sf", "units_mf"]]
        .sum(min_count=1)
    )
    want = panel.merge(per_county, on=["state", "county"], how="left")
    assert len(got) == len(panel)
    key = ["indicator_id", "region_id", "date"]
    merged = got.merge(want, on=key, suffixes=("", "_want"))
    assert len(merged) == len(got)
    for col in ("units_sf", "units_mf"):
        a, b = merged[col], merged[f"{col}_want"]
        assert ((a.isna() & b.isna()) | ((a - b).abs() <= 1e-6 * b.abs().clip(lower=1))).all(), col


def test_month_end_ignores_order_and_partitioning(spark):
    rng = random.Random(11)
    base = dt.date(2020, 1, 1)
    rows = []
    for _ in range(2000):
        value = rng.choice([None, float("nan"), 0.0, float(rng.randrange(100))])
        date = None if rng.random() < 0.02 else base + dt.timedelta(days=rng.randrange(120))
        rows.append((rng.choice(["A", "B"]), rng.choice(["r1", "r2", "r3"]), date, value))
    rows += rows[:200]  # exact repeats
    schema = "indicator_id string, region_id string, date date, value double"
    keys = ["indicator_id", "region_id"]
    first = latest_per_period(spark.createDataFrame(rows, schema), keys, "date", "value")
    shuffled = rows[:]
    rng.shuffle(shuffled)
    second = latest_per_period(spark.createDataFrame(shuffled, schema).repartition(7), keys, "date", "value")
    cols = first.columns
    assert same_rows(spark_rows(first, cols), spark_rows(second, cols))

    frame = pd.DataFrame(rows, columns=["indicator_id", "region_id", "date", "value"]).dropna(subset=["date"])
    frame["month"] = frame["date"].map(lambda d: (d.year, d.month))
    expected = []
    for (ind, reg, _), g in frame.groupby(["indicator_id", "region_id", "month"]):
        latest = g[g["date"] == g["date"].max()]
        vals = latest["value"].dropna()
        expected.append((ind, reg, latest["date"].iloc[0], None if vals.empty else float(vals.max())))
    want = spark.createDataFrame(expected, schema)
    assert same_rows(spark_rows(first, cols), spark_rows(want, cols))


def test_imputation_keeps_observed_values(spark, small_root):
    stages = HousingStages(spark, small_root)
    observed = stages.attached_panel.where(F.col("value").isNotNull())
    kept = stages.imputed.where(F.col("imputed_from") == "observed").drop("imputed_from")
    cols = observed.columns
    assert same_rows(spark_rows(observed, cols), spark_rows(kept, cols))


def test_rollup_conserves_totals(spark, small_root):
    rollup = queries.wealth_rollup(spark, small_root)
    stock = queries.value_stock(spark, small_root)
    state_total = rollup.where(F.col("level") == "state").agg(F.sum("avm_tot")).first()[0]
    stock_total = stock.where(F.col("state").isNotNull()).agg(F.sum("avm_tot")).first()[0]
    assert abs(state_total - stock_total) <= 1e-6 * abs(stock_total)
    counties = rollup.where(F.col("level") == "county").groupBy("date", "state").agg(F.sum("avm_tot").alias("c"))
    null_county = stock.where(F.col("state").isNotNull() & F.col("county").isNull()).groupBy("date", "state").agg(
        F.sum("avm_tot").alias("n"))
    states = rollup.where(F.col("level") == "state").select("date", "state", "avm_tot")
    check = states.join(counties, ["date", "state"], "left").join(null_county, ["date", "state"], "left")
    diff = check.select(F.abs(F.col("avm_tot") - F.coalesce("c", F.lit(0.0)) - F.coalesce("n", F.lit(0.0))).alias("d"))
    assert diff.agg(F.max("d")).first()[0] <= 1e-6 * abs(stock_total)


def _parse_by_rule(region_type: str, region: str) -> tuple:
    import re

    from hearth.functions.regions import STATE_CODES

    tokens = [re.sub(r"^\s+|\s+$", "", t) for t in region.split(";")]
    n = len(tokens)
    if region_type == "zip":
        m = re.search(r"[0-9]{5}", region)
        state = next((t for t in tokens if t in STATE_CODES), None)
        county = next((t for t in tokens if "county" in t.lower()), None)
        city = tokens[-1] if n in (4, 5) else None
        metro = tokens[2] if n > 3 and "county" not in tokens[2].lower() else None
        return (m.group(0) if m else None, state, county, city, metro)
    if region_type == "state":
        return (None, region, None, None, None)
    if region_type == "metro":
        return (None, tokens[1] if n == 2 else None, None, None, tokens[0])
    return (None, None, None, None, None)


def test_region_parsing_matches_rules_on_random_descriptions(spark):
    from hearth.plans.geography import parse_regions

    # made-up place names and codes for the test
    rng = random.Random(3)
    parts = ["01234", "98765", "123456", "Unassigned", "MA", "ma", "TX", "PR", "Elm County", "ELM COUNTY",
             "Oak Parish", "Birch Borough", "Northfield", "Ashby", "Cedar-Vale, MA", "", "Städtle"]
    rows = []
    for i in range(400):
        tokens = [rng.choice(parts) for _ in range(rng.randint(1, 6))]
        text = ";".join(rng.choice(["", " ", "  ", "\t"]) + t + rng.choice(["", " "]) for t in tokens)
        rows.append((str(i), rng.choice(["zip", "zip", "state", "metro", "city"]), text))
    df = spark.createDataFrame(rows, "region_id string, region_type string, region string")
    got = {r.region_id: (r.zip_code, r.state, r.county, r.city, r.metro) for r in parse_regions(df).collect()}
    for region_id, region_type, text in rows:
        assert got[region_id] == _parse_by_rule(region_type, text), (region_type, text)


def _impute_by_rule(rows: list[tuple]) -> list[tuple]:
    """Plain-Python imputation over (zip, date, indicator, value, state, county) rows."""
    observed = [r for r in rows if r[3] is not None]
    dates = sorted({r[1] for r in rows})
    inds = sorted({r[2] for r in rows})
    zips = sorted({r[0] for r in rows})
    seen = {(r[0], r[1], r[2]) for r in observed}
    newest = {}
    for r in sorted(rows, key=lambda r: (r[0], -r[1].toordinal(), r[2])):
        newest.setdefault(r[0], r)

    def mean(vals):
        return sum(vals) / len(vals) if vals else None

    out = [(r[0], r[1], r[2], r[3], "observed") for r in observed]
    for z in zips:
        state, county = newest[z][4], newest[z][5]
        if state is None:
            continue
        for d in dates:
            for i in inds:
                if (z, d, i) in seen:
                    continue
                cm = mean([r[3] for r in observed if r[1] == d and r[2] == i and r[4] == state
                           and county is not None and r[5] == county])
                sm = mean([r[3] for r in observed if r[1] == d and r[2] == i and r[4] == state])
                if cm is not None:
                    out.append((z, d, i, cm, "county"))
                elif sm is not None:
                    out.append((z, d, i, sm, "state"))
    return out


def test_imputation_matches_brute_force(spark):
    from hearth.plans.valuation import impute_panel

    # made-up ZIPs, places and values for the test
    rng = random.Random(5)
    zips = {f"z{i}": (rng.choice(["S1", "S2", None]), rng.choice(["C1", "C2", None])) for i in range(12)}
    rows = []
    for z, (state, county) in zips.items():
        for month in rng.sample(range(1, 13), rng.randint(1, 6)):
            for ind in rng.sample(["ZSFH", "ZCON"], rng.randint(1, 2)):
                value = None if rng.random() < 0.15 else float(rng.randrange(50, 500))
                rows.append((z, dt.date(2020, month, 1), ind, value, state, county))
    cols = ("indicator_id string, region_id string, date date, value double, metro string, metro_state string, "
            "region_type string, size_rank int, zip_code string, state string, county string, city string, "
            "RUCA1 int, units_sf double, units_mf double")
    panel = spark.createDataFrame(
        [(i, "r" + z, d, v, None, None, "zip", None, z, s, c, None, None, 1.0, 1.0) for z, d, i, v, s, c in rows], cols)
    got = sorted((r.zip_code, r.date, r.indicator_id, round(r.value, 9), r.imputed_from)
                 for r in impute_panel(panel).collect())
    want = sorted((z, d, i, round(v, 9), src) for z, d, i, v, src in _impute_by_rule(rows))
    assert got == want
