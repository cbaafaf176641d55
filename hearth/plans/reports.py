"""Reports over the valued stock and the monthly panel.

Each report aggregates first (map-side combined) and only then applies windows, so the
windows see one row per group member rather than the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import exact_sum, safe_ratio
from hearth.functions.regions import geo_label
from hearth.operators.growth import row_lag_growth
from hearth.operators.ranking import share_of_total, top_k_per_group
from hearth.plans.history import SINGLE_FAMILY

#: Roll-up levels of the stock value and their grouping columns (besides the date).
ROLLUP_LEVELS = [("state", ["state"]), ("county", ["state", "county"]), ("metro", ["metro"])]
#: Size of the ZIP count sketch: groups of up to 2^16 ZIPs are counted exactly, larger ones
#: with about 0.4% standard error.
ZIP_SKETCH_LG_K = 16
#: Rank accuracy of the approximate median (relative rank error about 1 / accuracy).
MEDIAN_ACCURACY = 10_000
TOP_K = 10


def _sums() -> list:
    return [exact_sum(F.col(c)).alias(c) for c in ("avm_sf", "avm_mf", "avm_tot")]


def wealth_rollup(stock: DataFrame) -> DataFrame:
    """Stock value per month rolled up to state, county and metro in one pass.

    One aggregation over grouping sets: rows are shuffled once; a row with a null
    grouping column only drops out of the levels that use that column.
    """
    keys = ["state", "county", "metro"]
    sets = [["date", *cols] for _, cols in ROLLUP_LEVELS]
    agg = stock.groupingSets(sets, "date", *keys).agg(
        *_sums(), F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid")
    )
    level = None
    for name, cols in ROLLUP_LEVELS:
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)
        cond = F.col("_gid") == gid
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return (
        agg.withColumn("level", level)
        .where(F.col("level").isNotNull())
        .select("level", "date", "state", "county", "metro", "avm_sf", "avm_mf", "avm_tot", "row_count")
    )


def state_wealth_growth(rollup: DataFrame) -> DataFrame:
    """Month and year growth of each state's total value, counting rows."""
    states = rollup.where(F.col("level") == "state").select("state", "date", "avm_tot")
    return row_lag_growth(states, ["state"], [F.col("date")], "avm_tot",
                          {"mom_change": 1, "yoy_change": 12}, carry_forward=False)


def county_wealth_growth(rollup: DataFrame) -> DataFrame:
    """Month and year growth of each county's total value (within its state), counting rows."""
    counties = rollup.where(F.col("level") == "county").select("state", "county", "date", "avm_tot")
    return row_lag_growth(counties, ["state", "county"], [F.col("date")], "avm_tot",
                          {"mom_change": 1, "yoy_change": 12}, carry_forward=False)


def property_type_wealth_share(stock: DataFrame) -> DataFrame:
    """Each state's monthly value split into single-family and multi-family shares."""
    per_state = stock.where(F.col("state").isNotNull()).groupBy("state", "date").agg(
        F.sum("avm_sf").alias("avm_sf"), F.sum("avm_mf").alias("avm_mf")
    )
    return per_state.withColumn("sf_share", safe_ratio(F.col("avm_sf"), F.col("avm_sf") + F.col("avm_mf")))


def division_wealth_month(stock: DataFrame) -> DataFrame:
    """Value per census division and month with its share of the month's national total."""
    per_div = stock.groupBy("region", "date").agg(F.sum("avm_tot").alias("avm_tot"))
    return share_of_total(per_div, ["date"], "avm_tot").where(F.col("region").isNotNull()).select(
        "region", "date", "avm_tot", "share"
    )


def metro_wealth_growth(stock: DataFrame) -> DataFrame:
    """Value per top metro and month with its year-over-year change (12 rows back)."""
    per_metro = stock.where(F.col("metro").isNotNull()).groupBy("metro", "date").agg(
        F.min("size_rank").alias("size_rank"), F.sum("avm_tot").alias("avm_tot")
    )
    return row_lag_growth(per_metro, ["metro"], [F.col("date")], "avm_tot", {"yoy_change": 12},
                          carry_forward=False).select("metro", "date", "size_rank", "avm_tot", "yoy_change")


def rurality_wealth_month(stock: DataFrame) -> DataFrame:
    """Value per rurality code and month with its share of the month's total."""
    per_code = stock.groupBy("date", "RUCA1").agg(F.sum("avm_tot").alias("avm_tot"))
    return share_of_total(per_code, ["date"], "avm_tot").select("date", "RUCA1", "avm_tot", "share")


def imputation_share(stock: DataFrame) -> DataFrame:
    """How much of each state's monthly value rests on imputed cells."""
    src = F.col("imputed_from")
    filled = src.isin("county", "state")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per_state = stock.where(F.col("state").isNotNull()).groupBy("state", "date").agg(
        count_if(src == "observed").alias("observed"),
        count_if(src == "county").alias("county_filled"),
        count_if(src == "state").alias("state_filled"),
        F.sum(F.when(filled, F.col("avm_tot")).otherwise(0.0)).alias("_filled_value"),
        F.sum("avm_tot").alias("_value"),
    )
    n_filled = F.col("county_filled") + F.col("state_filled")
    return per_state.select(
        "state", "date", "observed", "county_filled", "state_filled",
        safe_ratio(n_filled.cast("double"), (F.col("observed") + n_filled).cast("double")).alias("filled_share"),
        safe_ratio(F.col("_filled_value"), F.col("_value")).alias("wealth_filled_share"),
    )


def top_zip_wealth(zip_wealth: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` ZIPs with the largest total value in each month."""
    rows = zip_wealth.where(F.col("zip_code").isNotNull() & F.col("sum_tot").isNotNull())
    ranked = top_k_per_group(rows, ["date"], [F.col("sum_tot").desc(), F.col("zip_code").asc()], k)
    return ranked.select("date", "rank", "zip_code", "sum_tot")


def top_zip_growth(growth: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` ZIPs with the fastest year-over-year growth of total value in each month."""
    rows = growth.where(F.col("zip_code").isNotNull() & F.col("YoY_change_AVM_tot").isNotNull())
    ranked = top_k_per_group(rows, ["date"], [F.col("YoY_change_AVM_tot").desc(), F.col("zip_code").asc()], k)
    return ranked.select("date", "rank", "zip_code", "YoY_change_AVM_tot")


def zip_map_labels(zip_wealth: DataFrame) -> DataFrame:
    """ZIP value per month with a label a map can place."""
    return zip_wealth.where(F.col("zip_code").isNotNull()).select(
        "date", "zip_code", geo_label(F.col("zip_code")).alias("geo_label"), "sum_tot"
    )


def approx_distinct_zips(panel: DataFrame, lg_k: int = ZIP_SKETCH_LG_K) -> DataFrame:
    """Approximate number of distinct reporting ZIPs per state and month.

    A mergeable theta sketch per group: partial sketches are built on the map side and merged
    after the shuffle, so memory per group is bounded whatever its size.  Groups of up to
    2**``lg_k`` ZIPs are counted exactly.
    """
    rows = panel.where(F.col("value").isNotNull() & F.col("state").isNotNull() & F.col("zip_code").isNotNull())
    return rows.groupBy("state", "date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("zip_code", lg_k)).cast("double").alias("zips_estimate")
    )


def approx_state_value_median(panel: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median single-family value across a state's ZIP regions per month.

    ``percentile_approx`` keeps a bounded quantile summary per group that merges across
    partitions; it returns one of the group's own values.
    """
    rows = panel.where(
        (F.col("indicator_id") == SINGLE_FAMILY) & F.col("value").isNotNull() & ~F.isnan("value")
        & F.col("state").isNotNull()
    )
    return rows.groupBy("state", "date").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median_value"),
        F.count(F.lit(1)).alias("n"),
    )
