"""The housing jobs wired to one dataset folder.

:class:`HousingStages` builds each stage lazily from :class:`SourceTables` and reuses
it, so a job that needs several stages plans each once.  The one stage read several
times by different branches - the monthly panel with survey units, which the grid,
the group means, the newest-row lookup and the observed rows all read - is written
once to the session's checkpoint folder as Parquet, cutting the lineage so the value
history is scanned and thinned once, and later reads prune columns.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import geography as geo
from hearth.plans import history as hist
from hearth.plans import reports as rep
from hearth.plans import survey as sv
from hearth.plans import valuation as val
from hearth.plans import warehouse as wh
from hearth.session import state_root, tasks_for
from hearth.sources.sinks import VersionedTable
from hearth.sources.tables import SourceTables, table_path


#: Part of what published tables are recognised by; raise it when a change alters their rows.
PLAN_VERSION = 2

#: So many rows of the history, which are narrow, weigh as much as one of the valuation.
HISTORY_ROWS = 20

#: Source tables the valuation reads.
VALUATION_INPUTS = (
    "value_history", "region_catalog", "zip_crosswalk", "cbsa_counties", "county_codes", "ruca_codes",
    "metro_map", "acs_vacancy", "acs_tenure", "price_index", "state_divisions",
)


@dataclass(frozen=True)
class Scope:
    """What a valuation covers: series, inclusive date range (None: open) and survey vintages (None: all)."""

    indicators: tuple[str, ...] = hist.DEFAULT_INDICATORS
    start: dt.date | None = hist.DEFAULT_START
    end: dt.date | None = hist.DEFAULT_END
    vintages: tuple[int, ...] | None = sv.DEFAULT_VINTAGES

    @property
    def tag(self) -> str:
        """Short name of a scope; empty for the default one."""
        return "" if self == Scope() else hashlib.sha1(repr(self).encode()).hexdigest()[:10]


def input_fingerprint(spark: SparkSession, root: str, names: Sequence[str] = VALUATION_INPUTS, scope: Scope | None = None) -> str:
    """Fingerprint of the input files (path, size, modification time), the scope and the plan version.

    The listing runs as a Spark job over file metadata only: the binary file source
    does not read file bodies unless their content column is selected.
    """
    paths = [table_path(root, n) for n in names]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .select("path", "modificationTime", "length")
    )
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")).first()
    return "-".join(filter(None, [f"p{PLAN_VERSION}", (scope or Scope()).tag, str(row["n"]), f"{row['h'] & 0xFFFFFFFFFFFFFFFF:016x}"]))


class HousingStages:
    """Every stage of the valuation and its reports over one dataset folder."""

    def __init__(self, spark: SparkSession, root: str, materialize_panel: bool = True, scope: Scope | None = None,
                 export: DataFrame | None = None):
        """``export`` takes the place of the folder's value history; its panel is then never stored for other jobs."""
        self.spark = spark
        self.src = SourceTables(spark, root)
        if export is not None:
            self.src.value_history, materialize_panel = export, False
        self.root = self.src.root
        self._materialize_panel = materialize_panel
        self.scope = scope or Scope()

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once under the checkpoint folder, on shared storage that survives lost executors.

        A copy made from the same inputs for the same scope is read again instead of being written anew.
        """
        table = VersionedTable(self.spark, state_root(self.spark, self.root, "-".join(filter(None, [name, self.scope.tag]))))
        version = input_fingerprint(self.spark, self.root, scope=self.scope)
        return self.spark.read.parquet(table.current_for(version) or table.replace(df, note=version))

    # geography -----------------------------------------------------------------
    @cached_property
    def parsed_regions(self) -> DataFrame:
        return geo.parse_regions(self.src.region_catalog)

    @cached_property
    def zip_dominant_cbsa(self) -> DataFrame:
        return geo.zip_dominant(self.src.zip_crosswalk, geo.CBSA_XWALK)

    @cached_property
    def zip_dominant_county(self) -> DataFrame:
        return geo.zip_dominant(self.src.zip_crosswalk, geo.COUNTY_XWALK)

    @cached_property
    def cbsa_names(self) -> DataFrame:
        return geo.cbsa_names(self.src.cbsa_counties)

    @cached_property
    def county_names(self) -> DataFrame:
        return geo.county_names(self.src.county_codes)

    @cached_property
    def rurality_codes(self) -> DataFrame:
        return geo.rurality_codes(self.src.ruca_codes)

    @cached_property
    def top_metros(self) -> DataFrame:
        return geo.top_metros(self.src.metro_map)

    @cached_property
    def metro_zip_match(self) -> DataFrame:
        return geo.metro_matches(self.zip_dominant_cbsa, self.cbsa_names, self.top_metros).drop("RegionID")

    @cached_property
    def geography(self) -> DataFrame:
        s = self.src
        return geo.geography_dimension(s.region_catalog, s.zip_crosswalk, s.cbsa_counties, s.county_codes,
                                       s.metro_map, s.ruca_codes)

    @cached_property
    def geography_gaps(self) -> DataFrame:
        return geo.geography_gaps(self.geography)

    @cached_property
    def crosswalk_quality(self) -> DataFrame:
        return geo.crosswalk_quality(self.src.zip_crosswalk, self.src.county_codes, self.src.cbsa_counties)

    # history -------------------------------------------------------------------
    @cached_property
    def month_end_values(self) -> DataFrame:
        return hist.month_end_values(self.src.value_history)

    @cached_property
    def monthly_panel(self) -> DataFrame:
        # Written first, so that its true size decides how it is joined.
        geography = self._stored(self.geography, "geography")
        rows = self.src.table("value_history").count()  # files know their number of rows
        return hist.monthly_panel(self.src.value_history, geography, self.scope.indicators, self.scope.start, self.scope.end,
                                  tasks_for(self.spark, rows // HISTORY_ROWS))

    @cached_property
    def region_panel(self) -> DataFrame:
        return hist.region_panel(self.src.value_history, self.parsed_regions)

    # survey --------------------------------------------------------------------
    @cached_property
    def survey_table(self) -> DataFrame:
        return sv.survey_table(self.src.acs_vacancy, self.src.acs_tenure)

    @cached_property
    def own_use_units(self) -> DataFrame:
        return sv.own_use_units(self.survey_table)

    @cached_property
    def attached_panel(self) -> DataFrame:
        units = self.own_use_units
        if self.scope.vintages is not None:
            units = units.where(F.col("vintage").isin(*self.scope.vintages))
        panel = sv.attach_units_nearest(self.monthly_panel, units)
        return self._stored(panel, "attached_panel") if self._materialize_panel else panel

    @cached_property
    def attach_units_last_vintage(self) -> DataFrame:
        area_geo = self.zip_dominant_county.join(
            self.county_names, self.zip_dominant_county["geoid"] == self.county_names["stcountyFP"], "left"
        ).select(self.zip_dominant_county["zip"].alias("zip_code"), self.zip_dominant_county["state"], "county")
        return sv.attach_units_last_vintage(self.monthly_panel, self.own_use_units, area_geo, level="county")

    @cached_property
    def attach_units_state(self) -> DataFrame:
        latest = max(self.scope.vintages or sv.DEFAULT_VINTAGES)
        by_state = sv.units_by_state_vintage(self.own_use_units, self.zip_dominant_county).where(F.col("vintage") == latest)
        return self.monthly_panel.join(F.broadcast(by_state.select("state", "units_sf", "units_mf")), "state", "left").select(
            *self.monthly_panel.columns, "units_sf", "units_mf")

    # valuation -----------------------------------------------------------------
    @cached_property
    def grid_size(self) -> int:
        return val.grid_size(self.attached_panel)

    @cached_property
    def imputed(self) -> DataFrame:
        return val.impute_panel(self.attached_panel, rows=self.grid_size)

    @cached_property
    def with_growth(self) -> DataFrame:
        return val.percent_change(self.imputed, self.grid_size)

    @cached_property
    def with_division(self) -> DataFrame:
        return val.attach_division(self.with_growth, self.src.state_divisions)

    @cached_property
    def price_series(self) -> DataFrame:
        return val.price_index_series(self.src.price_index)

    @cached_property
    def deflated(self) -> DataFrame:
        dates = self.attached_panel.select("date").distinct()  # imputation and growth add none
        return val.deflate(self.with_division, self.price_series, dates)

    @cached_property
    def stock(self) -> DataFrame:
        return val.value_stock(self.deflated)

    @cached_property
    def fact(self) -> DataFrame:
        return val.fact_table(self.stock)

    # reports over the stock ----------------------------------------------------
    @cached_property
    def wealth_rollup(self) -> DataFrame:
        return rep.wealth_rollup(self.stock)

    # published-table stages, computed from a fact DataFrame ----------------------
    def staged_from_fact(self, fact: DataFrame) -> DataFrame:
        return wh.staging(wh.warehouse_rows(fact))

    @cached_property
    def staged(self) -> DataFrame:
        """Staging rows computed straight from the fact plan (no publishing)."""
        return self.staged_from_fact(self.fact)
