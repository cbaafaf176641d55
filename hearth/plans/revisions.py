"""Keeping a published valuation up to date with revised value exports.

A revision is followed from the rows it changes to all that depends on them, and only that is valued again:

1. Days on which a panel row was added, withdrawn or changed: their observed rows, and the means their gaps are filled from.
2. Days with gaps of ZIPs whose newest row has other attributes than before, since filled cells take those.
3. From the first of these days on, growth.  It looks back over a fixed number of rows, which are taken from the published table.

Days before the first changed one are not valued again, and of the others only those that came out different are written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import safe_ratio
from hearth.operators.dedup import keep_first
from hearth.operators.grid import missing_cells
from hearth.plans import valuation as val
from hearth.plans.changes import month_end_rows
from hearth.plans.publish import relation_name
from hearth.plans.stages import VALUATION_INPUTS, HousingStages, Scope, input_fingerprint
from hearth.session import output_root, state_root
from hearth.sources.daily import DailyTable, day_digests, differing_days

IMPUTED_COLUMNS = [*val.PANEL_COLUMNS, *val.UNIT_COLUMNS, "imputed_from"]


class PublishedValuation:
    """The valuation of a folder's tables with a given value export, published under the name ``relation``."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope | None = None, relation: str = "valuation"):
        self.spark, self.root, self.scope = spark, root, scope
        area = "-".join(filter(None, [relation, (scope or Scope()).tag]))
        self.table = DailyTable(spark, relation_name(root, relation, scope), output_root(spark, root, area))
        self._scratch = state_root(spark, root, f"{area}-steps")

    def _basis(self) -> str:
        """What a version rests on besides the export: the other tables, the scope and the plan."""
        others = [name for name in VALUATION_INPUTS if name != "value_history"]
        return "v" + input_fingerprint(self.spark, self.root, others, self.scope).replace("-", "_")

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written to shared storage once and read from there, which cuts their lineage."""
        path = f"{self._scratch}/{name}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def _panel(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._scratch}/panel-{version}")

    def _valued(self, stages: HousingStages, grown: DataFrame, panel: DataFrame) -> DataFrame:
        with_division = val.attach_division(grown, stages.src.state_divisions)
        return val.value_stock(val.deflate(with_division, stages.price_series, panel.select("date").distinct()))

    def publish(self, export: DataFrame) -> str:
        """Values the whole export and publishes it; returns the version."""
        version = f"{self._basis()}_{uuid.uuid4().hex}"
        stages = HousingStages(self.spark, self.root, scope=self.scope, export=export)
        panel = self._written(stages.attached_panel, f"panel-{version}")
        rows = val.grid_size(panel)
        return self.table.publish(self._valued(stages, val.percent_change(val.impute_panel(panel, rows=rows), rows), panel), version)

    def update(self, export: DataFrame) -> str:
        """Brings the published rows up to ``export`` and returns the version, the old one if nothing changed.

        The result equals :meth:`publish` of the same export.  That is also what is done when nothing has been published yet, or when
        another table, the scope or the plan has changed since.
        """
        old = self.table.version()
        basis = self._basis()
        if old is None or old.rsplit("_", 1)[0] != basis:
            return self.publish(export)
        version = f"{basis}_{uuid.uuid4().hex}"
        stages = HousingStages(self.spark, self.root, scope=self.scope, export=export)
        before, panel = self._panel(old), self._written(stages.attached_panel, f"panel-{version}")
        published = self.table.read(old)
        days = affected_days(before, panel, published)
        if not days:
            return old
        valued = self._written(self._valued(stages, regrown(panel, published, days), panel), f"rows-{version}")
        since = F.col("date") >= F.lit(days[0])
        changed = differing_days(self.table.days(old).where(since), day_digests(valued.select(*published.columns)))
        return self.table.publish(valued, version, replaced=F.col("date").isin(changed))


def affected_days(before: DataFrame, panel: DataFrame, published: DataFrame) -> list[dt.date]:
    """Days on which imputed rows can differ between two panels, in order; ``published`` holds the valuation of ``before``."""
    days = set(differing_days(day_digests(before), day_digests(panel)))
    if not days:
        return []

    def attributes(rows: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if c not in ("date", "indicator_id", "value", "zip_code")]
        newest = keep_first(rows.where(F.col("zip_code").isNotNull()), ["zip_code"], val.newest_order())
        return newest.select("zip_code", F.struct(*kept).alias("attributes"))

    moved = attributes(before).withColumnRenamed("attributes", "earlier").join(attributes(panel), "zip_code", "full").where(
        ~F.col("earlier").eqNullSafe(F.col("attributes"))).select("zip_code", F.lit(True).alias("_moved"))
    observed = F.col("value").isNotNull() & ~F.isnan("value")
    # Only ZIPs that moved keep their code, so gaps are looked for in these alone, over the dates and indicators of all.
    marked = panel.join(moved, "zip_code", "left").withColumn("zip_code", F.when(F.col("_moved"), F.col("zip_code")))
    gaps = missing_cells(marked, val.GRID_SMALL_DIMS, val.GRID_UNIT, observed).select("date")
    filled = published.where("imputed_from != 'observed'").join(moved, "zip_code", "left_semi").select("date")
    days.update(r[0] for r in gaps.union(filled).distinct().collect())

    indicators = [{r[0] for r in rows.select("indicator_id").distinct().collect()} for rows in (before, panel)]
    if indicators[0] != indicators[1]:  # a new indicator opens cells on every day
        days.update(r[0] for r in before.union(panel).select("date").distinct().collect())
    return sorted(days)


def regrown(panel: DataFrame, published: DataFrame, days: list[dt.date]) -> DataFrame:
    """Imputed rows with growth from the first of ``days`` on: imputed anew on these days, else as published."""
    first, anew = F.lit(days[0]), F.col("date").isin(days)
    kept = published.select(*IMPUTED_COLUMNS)
    back = Window.partitionBy(*val.GROWTH_SERIES).orderBy(
        F.desc("date"), F.desc(F.col("imputed_from") != "observed"), F.desc("value"))
    context = kept.where(F.col("date") < first).withColumn("_back", F.row_number().over(back)).where(
        F.col("_back") <= max(val.VALUE_LAGS.values())).drop("_back")
    imputed = val.impute_panel(panel, within=anew, rows=val.grid_size(panel.where(anew)))
    rows = imputed.unionByName(kept.where((F.col("date") >= first) & ~anew)).unionByName(context)
    return val.percent_change(rows, val.grid_size(panel)).where(F.col("date") >= first)


def state_revisions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How far each state's monthly value moved between two valuations: both totals and their ratio, for every month of either."""
    def totals(stock: DataFrame, name: str) -> DataFrame:
        return month_end_rows(stock).where(F.col("state").isNotNull()).groupBy("state", "month").agg(F.sum("avm_tot").alias(name))

    return totals(earlier, "old_tot").join(totals(later, "new_tot"), ["state", "month"], "full").withColumn(
        "ratio", safe_ratio(F.col("new_tot"), F.col("old_tot")))
