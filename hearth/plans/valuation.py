"""The valuation: imputation, growth, division, deflation and the value of the stock.

    value(zip, type, month) = home value / (price index / 100) x own-use units(zip, type, nearest vintage)

Each function takes and returns a DataFrame; :mod:`hearth.plans.stages` wires them
to the source tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import is_plain_decimal, safe_ratio
from hearth.functions.regions import strip_space
from hearth.operators.asof import asof_nearest
from hearth.operators.growth import row_lag_growth
from hearth.operators.impute import group_means, impute_hierarchical
from hearth.operators.grid import complete_grid
from hearth.operators.joins import broadcast_lookup
from hearth.plans.history import CONDO, SINGLE_FAMILY
from hearth.session import tasks_for

PANEL_COLUMNS = [
    "indicator_id", "region_id", "date", "value", "metro", "metro_state", "region_type", "size_rank",
    "zip_code", "state", "county", "city", "RUCA1",
]
UNIT_COLUMNS = ["units_sf", "units_mf"]
GRID_SMALL_DIMS = ["date", "indicator_id"]
GRID_UNIT = "zip_code"
#: Imputation levels, finest first: the county mean, then the state mean.
IMPUTE_LEVELS = [("county", ["state", "county"]), ("state", ["state"])]
#: What makes a ZIP's row the newest, whose attributes its filled cells take.
NEWEST_ORDER = [("date", "desc_nulls_last"), ("indicator_id", "asc_nulls_last"), ("region_id", "asc_nulls_last")]
#: Row lags of the nominal value changes: month, quarter and year.
VALUE_LAGS = {"yoy_change": 12, "qoq_change": 3, "mom_change": 1}
GROWTH_SERIES = ["region_id", "indicator_id"]

#: Column names of the published fact table, in order, mapped from the panel's names.
FACT_COLUMNS = [
    ("index", "index"), ("region_id", "region_id"), ("metro", "metro"), ("metro_state", "metro_state"),
    ("region_type", "region_type"), ("size_rank", "size_rank"), ("zip_code", "zip_code"), ("state", "state"),
    ("county", "county"), ("city", "city"), ("RUCA1", "RUCA1"), ("indicator_id", "indicator_id"),
    ("date", "date"), ("value", "value"),
    ("units_sf", "Total estimated single-family owner-occupied"),
    ("units_mf", "Total estimated multi-family owner-occupied"),
    ("yoy_change", "YoY % change"), ("qoq_change", "QoQ % change"), ("mom_change", "MoM % change"),
    ("region", "region"), ("chained_dollar_index", "chained_dollar_index"), ("value_inf_adj", "value_inf_adj"),
    ("avm_sf", "AVM_SF"), ("avm_mf", "AVM_MF"), ("avm_tot", "AVM_Tot"), ("imputed_from", "imputed_from"),
]
ROW_KEY = ["date", "indicator_id", "zip_code", "region_id"]


def panel_grid(panel: DataFrame) -> DataFrame:
    """The panel's dense grid of (date, indicator, ZIP) with observed row counts and mean value."""
    return complete_grid(panel, GRID_SMALL_DIMS, GRID_UNIT, "value")


def panel_group_means(panel: DataFrame) -> DataFrame:
    """Unweighted means of observed values per date and indicator in each county and state."""
    observed = panel.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return group_means(observed, GRID_SMALL_DIMS, IMPUTE_LEVELS, "value")


def newest_order() -> list[Column]:
    return [getattr(F, direction)(name) for name, direction in NEWEST_ORDER]


def impute_panel(panel: DataFrame, within: Column | None = None, rows: int = 0) -> DataFrame:
    """Observed rows plus grid cells filled from the county mean, else the state mean.

    A filled cell takes its other columns from the ZIP's newest row (latest date, then
    smaller indicator, then smaller region id) and is dropped when that has no state.
    ``within``, a condition on date and indicator, computes only that part of the result.
    ``rows``, about how many rows that gives (:func:`grid_size`), sets how many tasks share them.
    """
    out = impute_hierarchical(
        panel,
        small_dims=GRID_SMALL_DIMS,
        unit=GRID_UNIT,
        value="value",
        levels=IMPUTE_LEVELS,
        newest_order=newest_order(),
        require="state",
        within=within,
        rows=rows,
    )
    return out.select(*PANEL_COLUMNS, *UNIT_COLUMNS, "imputed_from")


def grid_size(panel: DataFrame) -> int:
    """About how many cells the grid of a stored panel has, and so how many rows its imputed panel has."""
    sizes = panel.agg(*[F.approx_count_distinct(c) for c in [*GRID_SMALL_DIMS, GRID_UNIT]]).first()
    return math.prod(sizes)


def percent_change(panel: DataFrame, rows: int = 0) -> DataFrame:
    """Month, quarter and year changes of the nominal value per region and indicator.

    Rows of a series are ordered by date, observed rows first on equal dates, then by
    value; values are carried forward over nulls for the computation only.

    Series are dealt over all shuffle partitions, and over more where ``rows``, about how many there are, asks for it.  Rows are wide
    and compress well, so adaptive execution, which goes by compressed size, would merge them into a few tasks that each sort gigabytes.
    """
    parts = tasks_for(panel.sparkSession, rows)
    order = [F.col("date").asc_nulls_first(), (F.col("imputed_from") != "observed").asc_nulls_last(),
             F.col("value").asc_nulls_first()]
    return row_lag_growth(panel.repartition(parts, *GROWTH_SERIES), GROWTH_SERIES, order, "value", VALUE_LAGS)


def attach_division(df: DataFrame, state_divisions: DataFrame) -> DataFrame:
    """Census division of each row's state as ``region`` (spaces around the name removed)."""
    lookup = state_divisions.select(F.col("state").alias("_div_state"), strip_space(F.col("region")).alias("region"))
    lookup = broadcast_lookup(lookup)
    return df.join(lookup, df["state"] == lookup["_div_state"], "left").drop("_div_state")


def price_index_series(price_index: DataFrame) -> DataFrame:
    """The price index as (date, index), keeping rows whose value is a decimal number."""
    return price_index.where(is_plain_decimal(F.col("value"))).select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        strip_space(F.col("value")).cast("double").alias("index"),
    ).where(F.col("date").isNotNull())


def deflate(df: DataFrame, series: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Attach the nearest index date's index (no key; ties to the earlier date) and the
    value in constant dollars: ``value / (index / 100)``.  ``dates`` may give the dates of
    ``df``, one column, where they are cheaper to find elsewhere."""
    matched = asof_nearest(df, series.select("date", "index").distinct(), on="date", values=["index"], left_times=dates)
    cdi = F.col("index") / F.lit(100.0)
    return (
        matched.withColumn("chained_dollar_index", cdi)
        .withColumn("value_inf_adj", safe_ratio(F.col("value"), F.col("chained_dollar_index")))
        .drop("index")
    )


def value_stock(df: DataFrame) -> DataFrame:
    """Value of the own-use stock per row: constant-dollar value times the units of the
    row's property type (single-family on single-family rows, multi-family on condo rows)."""
    is_sf = F.col("indicator_id") == SINGLE_FAMILY
    is_mf = F.col("indicator_id") == CONDO
    return (
        df.withColumn("units_sf", F.when(is_mf, F.lit(None).cast("double")).otherwise(F.col("units_sf")))
        .withColumn("units_mf", F.when(is_sf, F.lit(None).cast("double")).otherwise(F.col("units_mf")))
        .withColumn("avm_sf", F.coalesce(F.when(is_sf, F.col("value_inf_adj") * F.col("units_sf")), F.lit(0.0)))
        .withColumn("avm_mf", F.coalesce(F.when(is_mf, F.col("value_inf_adj") * F.col("units_mf")), F.lit(0.0)))
        .withColumn("avm_tot", F.col("avm_sf") + F.col("avm_mf"))
    )


def row_index(*keys: str):
    """Deterministic surrogate id of a row from its key columns."""
    return F.xxhash64(*keys)


def fact_table(stock: DataFrame) -> DataFrame:
    """The published fact table: stock rows with a row id, under the published names."""
    with_id = stock.withColumn("index", row_index(*ROW_KEY))
    return with_id.select(*[F.col(src).alias(dst) for src, dst in FACT_COLUMNS])


def state_wealth_real(attached: DataFrame, series: DataFrame) -> DataFrame:
    """Constant-dollar value per state and month from observed rows only (no grid, no
    imputation), with the number of distinct ZIPs."""
    rows = deflate(attached.where(F.col("value").isNotNull()), series)
    is_sf = F.col("indicator_id") == SINGLE_FAMILY
    is_mf = F.col("indicator_id") == CONDO
    avm_sf = F.coalesce(F.when(is_sf, F.col("value_inf_adj") * F.col("units_sf")), F.lit(0.0))
    avm_mf = F.coalesce(F.when(is_mf, F.col("value_inf_adj") * F.col("units_mf")), F.lit(0.0))
    return (
        rows.where(F.col("state").isNotNull())
        .groupBy("state", "date")
        .agg(
            F.sum(avm_sf).alias("avm_sf"),
            F.sum(avm_mf).alias("avm_mf"),
            F.sum(avm_sf + avm_mf).alias("avm_tot"),
            F.countDistinct("zip_code").alias("zip_count"),
        )
    )
