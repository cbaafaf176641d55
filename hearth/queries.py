"""Named jobs.  Each takes ``(spark, root)``, where ``root`` is the folder holding the
source tables as ``<name>.parquet``, and returns a DataFrame.

Jobs that publish (history ingest, fact, warehouse load, staging view, marts and the
refresh) write under the session warehouse and return a read of what they published.
Jobs on the imputed panel first write the panel to the checkpoint folder, or read the copy
made from the same inputs; those on the monthly panel do so with the geography.  All others are lazy plans.  Jobs of the valuation take a
:class:`~hearth.plans.stages.Scope` that sets indicators, dates and survey vintages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import analyses, changes
from hearth.plans import history as hist
from hearth.plans import publish as pub
from hearth.plans import reports as rep
from hearth.plans import survey as sv
from hearth.plans import valuation as val
from hearth.plans import warehouse as wh
from hearth.plans.stages import HousingStages, Scope, input_fingerprint
from hearth.session import state_root
from hearth.sources.tables import SourceTables
from hearth.streaming.month_end import current_month_end, run_month_end_stream


#: Scopes that are valued side by side.
SCENARIOS = {
    "default": Scope(),
    "latest_survey": Scope(vintages=(2021,)),
    "single_family": Scope(indicators=(hist.SINGLE_FAMILY,), start=dt.date(2015, 1, 1), end=dt.date(2019, 12, 31), vintages=(2017, 2021)),
}


def _stages(spark: SparkSession, root: str, materialize_panel: bool = True, scope: Scope | None = None) -> HousingStages:
    return HousingStages(spark, root, materialize_panel=materialize_panel, scope=scope)


# geography --------------------------------------------------------------------------
def parse_regions(spark: SparkSession, root: str) -> DataFrame:
    """Region descriptions parsed into ZIP, state, county, city and metro by region type."""
    return _stages(spark, root).parsed_regions


def zip_dominant_cbsa(spark: SparkSession, root: str) -> DataFrame:
    """One metro area per ZIP: the one holding the largest share of addresses."""
    return _stages(spark, root).zip_dominant_cbsa


def zip_dominant_county(spark: SparkSession, root: str) -> DataFrame:
    """One county per ZIP: the one holding the largest share of addresses."""
    return _stages(spark, root).zip_dominant_county


def cbsa_names(spark: SparkSession, root: str) -> DataFrame:
    """Metro-area code to title lookup from the central counties of the delineation."""
    return _stages(spark, root).cbsa_names


def county_names(spark: SparkSession, root: str) -> DataFrame:
    """County code to name lookup keyed by the five-digit county code."""
    return _stages(spark, root).county_names


def rurality_codes(spark: SparkSession, root: str) -> DataFrame:
    """ZIP to primary rurality code."""
    return _stages(spark, root).rurality_codes


def top_metros(spark: SparkSession, root: str) -> DataFrame:
    """Metros with size rank up to 100, with name stem and parsed state list."""
    return _stages(spark, root).top_metros


def metro_zip_match(spark: SparkSession, root: str) -> DataFrame:
    """ZIPs matched to top metros on metro-area title stem and state (full outer)."""
    return _stages(spark, root).metro_zip_match


def geography_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The ZIP geography dimension."""
    return _stages(spark, root).geography


def geography_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per state, ZIP regions missing crosswalk attributes and crosswalk ZIPs without a region."""
    return _stages(spark, root).geography_gaps


def crosswalk_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the ZIP crosswalk per crosswalk type."""
    return _stages(spark, root).crosswalk_quality


# history ----------------------------------------------------------------------------
def history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validated, de-duplicated value rows (failures go to the quarantine table)."""
    return pub.ingest_history(spark, root)


def month_end_values(spark: SparkSession, root: str) -> DataFrame:
    """Every series thinned to its last observation of each calendar month."""
    return _stages(spark, root).month_end_values


def monthly_panel(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Monthly single-family and condo values of ZIP regions with their geography."""
    return _stages(spark, root, scope=scope).monthly_panel


def region_panel_any_level(spark: SparkSession, root: str) -> DataFrame:
    """Monthly panel of every indicator at every region level with parsed attributes."""
    return _stages(spark, root).region_panel


def history_stream_month_end(spark: SparkSession, root: str) -> DataFrame:
    """The month-end panel maintained by a streaming job over the value export.

    The stream state is kept per version of the export (its file fingerprint): a
    repeated call over unchanged files resumes from the last committed batch and
    reads nothing twice, while an export replaced in place starts a fresh stream
    instead of being skipped as already seen.  For a landing folder that keeps
    receiving new files, call :func:`run_month_end_stream` with one fixed state folder.
    """
    version = input_fingerprint(spark, root, ["value_history"])
    state_dir = state_root(spark, root, f"history_stream_month_end/{version}")
    run_month_end_stream(spark, f"{root.rstrip('/')}/value_history.parque[t]", state_dir)  # a pattern for this one name
    return current_month_end(spark, state_dir)


def indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every indicator by region type."""
    s = SourceTables(spark, root)
    return hist.indicator_coverage(s.value_history, s.region_catalog, s.indicator_catalog)


def history_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data quality of the value export per indicator."""
    s = SourceTables(spark, root)
    return hist.history_quality_report(s.value_history, s.region_catalog, s.indicator_catalog)


def price_to_rent_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Price-to-rent ratio per region and month."""
    return hist.price_to_rent_ratio(SourceTables(spark, root).value_history)


def weekly_series_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month-end view of the weekly series with month and year changes."""
    s = SourceTables(spark, root)
    return hist.weekly_series_monthly(s.value_history, s.indicator_catalog)


# survey -----------------------------------------------------------------------------
def survey_table(spark: SparkSession, root: str) -> DataFrame:
    """Numeric survey table per ZIP area and vintage."""
    return _stages(spark, root).survey_table


def survey_structure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Owner and renter units by structure type per ZIP area and vintage."""
    return sv.structure_counts(_stages(spark, root).survey_table)


def tenure_shares(spark: SparkSession, root: str) -> DataFrame:
    """Owner-occupied and single-family shares per ZIP area and vintage."""
    return sv.tenure_shares(sv.structure_counts(_stages(spark, root).survey_table))


def tenure_shares_filled(spark: SparkSession, root: str) -> DataFrame:
    """Tenure shares with undefined shares filled by the vintage's weighted mean."""
    return sv.tenure_shares_filled(_stages(spark, root).survey_table)


def own_use_units(spark: SparkSession, root: str) -> DataFrame:
    """Own-use housing units by property type per ZIP area and vintage."""
    return _stages(spark, root).own_use_units


def survey_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the survey tables per vintage."""
    s = SourceTables(spark, root)
    return sv.survey_quality_report(s.acs_vacancy, s.acs_tenure)


def units_by_state_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Own-use units by property type per state and vintage."""
    st = _stages(spark, root)
    return sv.units_by_state_vintage(st.own_use_units, st.zip_dominant_county)


def attach_units_nearest(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Panel rows with the own-use units of their ZIP's nearest survey vintage."""
    return _stages(spark, root, materialize_panel=False, scope=scope).attached_panel


def attach_units_last_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the last vintage's units of their county."""
    return _stages(spark, root).attach_units_last_vintage


# valuation --------------------------------------------------------------------------
def complete_grid(spark: SparkSession, root: str) -> DataFrame:
    """The panel's dense (date, indicator, ZIP) grid with observed counts and means."""
    return val.panel_grid(_stages(spark, root).attached_panel)


def group_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean observed value per date and indicator in each county and state."""
    return val.panel_group_means(_stages(spark, root).attached_panel)


def impute_hierarchical(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Observed panel rows plus cells filled from county, else state means."""
    return _stages(spark, root, scope=scope).imputed


def percent_change_value(spark: SparkSession, root: str) -> DataFrame:
    """Imputed panel with month, quarter and year changes of the nominal value."""
    return _stages(spark, root).with_growth


def division_of_state(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the census division of their state."""
    return _stages(spark, root).with_division


def price_index_series(spark: SparkSession, root: str) -> DataFrame:
    """The price index as a clean monthly series."""
    return _stages(spark, root).price_series


def deflate_values(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Panel rows with the nearest price index and constant-dollar values."""
    return _stages(spark, root, scope=scope).deflated


def value_stock(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Panel rows with the value of their own-use housing stock."""
    return _stages(spark, root, scope=scope).stock


def valuation_fact(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Compute and publish the fact table (a new version); return what was published."""
    return spark.read.parquet(pub.publish_fact(spark, root, scope=scope))


def state_wealth_real(spark: SparkSession, root: str) -> DataFrame:
    """Constant-dollar own-use housing value per state and month from observed rows only."""
    st = _stages(spark, root, materialize_panel=False)
    return val.state_wealth_real(st.attached_panel, st.price_series)


# warehouse --------------------------------------------------------------------------
def warehouse_load(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Replace the warehouse table (and its day-partitioned copy) from the fact table."""
    fingerprint = input_fingerprint(spark, root, scope=scope)
    table_version, _ = pub.load_warehouse(spark, root, pub.fact_path(spark, root, fingerprint, scope), fingerprint, scope)
    return spark.read.parquet(table_version)


def staging_view(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """The staging view over the published partitioned table."""
    return pub.staging_view(spark, root, scope=scope)


def core_mart(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """The core mart, materialised as a table, ordered by date and ZIP."""
    return pub.read_mart(spark, pub.build_core_mart(spark, root, legacy_numerator=False, scope=scope))


def core_mart_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The core mart with the originally published growth numerators."""
    return pub.read_mart(spark, pub.build_core_mart(spark, root, legacy_numerator=True))


def monthly_refresh_restart(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Restartable refresh of fact, warehouse and mart; returns the mart."""
    return pub.monthly_refresh(spark, root, scope=scope)


def zip_month_wealth(spark: SparkSession, root: str) -> DataFrame:
    """Total owner-occupied housing value per ZIP and month."""
    return wh.zip_month_wealth(_stages(spark, root).staged)


def _growth(spark: SparkSession, root: str, legacy: bool) -> DataFrame:
    out = wh.aggregate_growth(wh.zip_month_wealth(_stages(spark, root).staged), legacy_numerator=legacy)
    return out.withColumn("date", F.col("date").cast("date"))


def aggregate_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month, quarter and year growth of ZIP value by property type and in total."""
    return _growth(spark, root, legacy=False)


def aggregate_growth_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The growth columns with the single-family sum as every numerator."""
    return _growth(spark, root, legacy=True)


# reports ----------------------------------------------------------------------------
def wealth_rollup(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """ZIP value rolled up to county, metro and state per month."""
    return _stages(spark, root, scope=scope).wealth_rollup


def state_wealth_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month and year growth of each state's total value."""
    return rep.state_wealth_growth(_stages(spark, root).wealth_rollup)


def county_wealth_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month and year growth of each county's total value."""
    return rep.county_wealth_growth(_stages(spark, root).wealth_rollup)


def property_type_wealth_share(spark: SparkSession, root: str) -> DataFrame:
    """Single-family versus multi-family split of each state's monthly value."""
    return rep.property_type_wealth_share(_stages(spark, root).stock)


def division_wealth_month(spark: SparkSession, root: str) -> DataFrame:
    """Value per census division and month with its national share."""
    return rep.division_wealth_month(_stages(spark, root).stock)


def metro_wealth_growth(spark: SparkSession, root: str) -> DataFrame:
    """Value per top metro and month with year-over-year change."""
    return rep.metro_wealth_growth(_stages(spark, root).stock)


def rurality_wealth_month(spark: SparkSession, root: str) -> DataFrame:
    """Value per rurality code and month with its share of the month."""
    return rep.rurality_wealth_month(_stages(spark, root).stock)


def imputation_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each state's monthly valuation resting on imputed cells."""
    return rep.imputation_share(_stages(spark, root).stock)


def top_zip_wealth(spark: SparkSession, root: str) -> DataFrame:
    """The ten most valuable ZIPs of each month."""
    return rep.top_zip_wealth(wh.zip_month_wealth(_stages(spark, root).staged))


def top_zip_growth(spark: SparkSession, root: str) -> DataFrame:
    """The ten fastest-growing ZIPs of each month (year over year)."""
    staged = _stages(spark, root).staged
    return rep.top_zip_growth(wh.aggregate_growth(wh.zip_month_wealth(staged)))


def zip_map_labels(spark: SparkSession, root: str) -> DataFrame:
    """Map-ready ZIP value per month with a geographic label."""
    return rep.zip_map_labels(wh.zip_month_wealth(_stages(spark, root).staged))


def approx_distinct_zips(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of reporting ZIPs per state and month."""
    return rep.approx_distinct_zips(_stages(spark, root).monthly_panel)


def approx_state_value_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median single-family value across a state's ZIPs per month."""
    return rep.approx_state_value_median(_stages(spark, root).monthly_panel)


# changes and comparisons --------------------------------------------------------------
def attach_units_state(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the last vintage's units of their whole state."""
    return _stages(spark, root).attach_units_state


def national_value_month(spark: SparkSession, root: str) -> DataFrame:
    """National housing value per month in current and constant dollars with yearly growth."""
    return changes.national_value_month(_stages(spark, root).stock)


def value_change_split(spark: SparkSession, root: str) -> DataFrame:
    """Each state's yearly change in value, split into prices, units and ZIPs entering or leaving."""
    return changes.value_change_split(_stages(spark, root).stock)


def imputation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well imputation would have guessed the observed home values."""
    return changes.imputation_backtest(_stages(spark, root).attached_panel)


def export_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which months of which series a new export adds, revises or withdraws."""
    return changes.export_change_log(SourceTables(spark, root).value_history)


def published_relations(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes and reports the relations that other sessions read by name."""
    return pub.published_relations(spark, root)


def valuation_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the valuation of several scopes and compares their value by state and month."""
    out = None
    for name, scope in SCENARIOS.items():
        fact = spark.read.parquet(pub.fact_path(spark, root, input_fingerprint(spark, root, scope=scope), scope))
        rows = fact.where(F.col("state").isNotNull()).groupBy(F.lit(name).alias("scenario"), "state", "date").agg(
            F.count("*").alias("row_count"), F.sum("AVM_SF").alias("avm_sf"), F.sum("AVM_MF").alias("avm_mf"), F.sum("AVM_Tot").alias("avm_tot"))
        out = rows if out is None else out.union(rows)
    return out


# analyses -------------------------------------------------------------------------------
def value_downturns(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of a region's home values from a peak, its depth and its recovery."""
    st = _stages(spark, root)
    return analyses.value_downturns(st.month_end_values, st.src.indicator_catalog)


def home_value_inequality(spark: SparkSession, root: str) -> DataFrame:
    """How unequally housing value is spread over homes, per month, by state and nationally."""
    return analyses.home_value_inequality(_stages(spark, root).stock)


def value_survey_margins(spark: SparkSession, root: str) -> DataFrame:
    """Each state's housing value with the margin of error of the survey's unit counts."""
    st = _stages(spark, root)
    margins = analyses.unit_margins(st.src.acs_vacancy, st.src.acs_tenure, st.scope.vintages)
    return analyses.value_survey_margins(st.stock, st.attached_panel, margins)


def area_value_apportioned(spark: SparkSession, root: str) -> DataFrame:
    """Housing value of every county and metro area per month, with ZIPs split by their share of addresses."""
    st = _stages(spark, root)
    return analyses.area_value_apportioned(st.stock, st.src.zip_crosswalk, st.county_names, st.cbsa_names)
