"""Publishing the fact table: warehouse load, staging view, ZIP wealth, growth and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.names import sanitize_columns
from hearth.functions.regions import strip_space
from hearth.operators.growth import row_lag_growth
from hearth.operators.joins import broadcast_lookup

#: Staging columns in order: (published column, staging name).
STAGING_COLUMNS = [
    ("index", "index"), ("date", "date"), ("indicator_id", "indicator_id"), ("zip_code", "zip_code"),
    ("region_id", "region_id"), ("value", "AVM_value"), ("metro", "metro"), ("metro_state", "metro_state"),
    ("region_type", "region_type"), ("size_rank", "size_rank"), ("state", "state"), ("county", "county"),
    ("city", "city"), ("RUCA1", "RUCA1"),
    ("Total_estimated_single_family_owner_occupied", "count_of_sf_owner_occupied"),
    ("Total_estimated_multi_family_owner_occupied", "count_of_mf_owner_occupied"),
    ("YoY___change", "YoY_change_AVM_value"), ("QoQ___change", "QoQ_change_AVM_value"),
    ("MoM___change", "MoM_change_AVM_value"), ("region", "region"),
    ("chained_dollar_index", "chained_dollar_index"), ("value_inf_adj", "AVM_value_inf_adj"),
    ("AVM_SF", "agg_AVM_sf"), ("AVM_MF", "agg_AVM_mf"), ("AVM_Tot", "agg_AVM_tot"),
]
MEASURES = ["sf", "mf", "tot"]
#: Growth lags of the mart, in rows: month, quarter, year.
GROWTH_LAGS = [("MoM", 1), ("QoQ", 3), ("YoY", 12)]
GROWTH_COLUMNS = [f"{p}_change_AVM_{m}" for m in MEASURES for p, _ in GROWTH_LAGS]


def warehouse_rows(fact: DataFrame) -> DataFrame:
    """The fact table under warehouse-safe column names (raises on a name collision)."""
    return sanitize_columns(fact)


def _staging_columns() -> list[str]:
    return [f"{f'cast(`{src}` as timestamp_ntz)' if src == 'date' else f'`{src}`'} as `{dst}`" for src, dst in STAGING_COLUMNS]


def staging(published: DataFrame) -> DataFrame:
    """The 25 staging columns with analyst names; the date as a timestamp without zone."""
    return published.selectExpr(*_staging_columns())


def staging_query(relation: str) -> str:
    """The staging rows of a published relation, as the text of a lasting view."""
    return f"select {', '.join(_staging_columns())} from {relation}"


def zip_month_wealth(staged: DataFrame) -> DataFrame:
    """Total value per ZIP and month summed over indicator rows (a null ZIP is its own group)."""
    return staged.groupBy("date", "zip_code").agg(
        F.sum("agg_AVM_sf").alias("sum_sf"), F.sum("agg_AVM_mf").alias("sum_mf"), F.sum("agg_AVM_tot").alias("sum_tot")
    )


def aggregate_growth(zip_wealth: DataFrame, legacy_numerator: bool = False) -> DataFrame:
    """Month, quarter and year growth of each ZIP's value sums by property type and in total.

    ``sum / sum k rows earlier - 1`` per ZIP in date order.  With ``legacy_numerator``
    every numerator is the single-family sum, as the originally published mart computed.
    """
    out = zip_wealth
    for m in MEASURES:
        lags = {f"{p}_change_AVM_{m}": k for p, k in GROWTH_LAGS}
        out = row_lag_growth(out, ["zip_code"], [F.col("date")], f"sum_{m}", lags, carry_forward=False,
                             numerator="sum_sf" if legacy_numerator else None)
    return out.select("date", "zip_code", *GROWTH_COLUMNS)


def core_mart(staged: DataFrame, state_divisions: DataFrame, growth: DataFrame) -> DataFrame:
    """Staging rows with the derived census division and their ZIP-month growth.

    Growth is one row per ZIP and month, so every indicator row of that ZIP and month
    repeats it; the growth columns must not be summed.  Null ZIPs get null growth.
    """
    lookup = broadcast_lookup(
        state_divisions.select(F.col("state").alias("_div_state"), strip_space(F.col("region")).alias("region_dbt_derived"))
    )
    with_div = staged.join(lookup, staged["state"] == lookup["_div_state"], "left").drop("_div_state")
    g = growth.select(F.col("date").alias("_g_date"), F.col("zip_code").alias("_g_zip"), *GROWTH_COLUMNS)
    cond = (with_div["date"] == g["_g_date"]) & (with_div["zip_code"] == g["_g_zip"])
    return with_div.join(g, cond, "left").drop("_g_date", "_g_zip")
