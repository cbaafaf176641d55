"""Reading the landed source tables of one dataset folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearth.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Giving the schema up front means nothing is inferred, text codes stay text, and a
    file whose physical types contradict the declaration fails at the scan instead of
    silently changing meaning downstream.  Filters and projections applied later are
    pushed into this scan by Catalyst.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class SourceTables:
    """Lazily opened source tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @cached_property
    def value_history(self) -> DataFrame:
        return self.table("value_history")

    @cached_property
    def region_catalog(self) -> DataFrame:
        return self.table("region_catalog")

    @cached_property
    def indicator_catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @cached_property
    def zip_crosswalk(self) -> DataFrame:
        return self.table("zip_crosswalk")

    @cached_property
    def cbsa_counties(self) -> DataFrame:
        return self.table("cbsa_counties")

    @cached_property
    def county_codes(self) -> DataFrame:
        return self.table("county_codes")

    @cached_property
    def ruca_codes(self) -> DataFrame:
        return self.table("ruca_codes")

    @cached_property
    def metro_map(self) -> DataFrame:
        return self.table("metro_map")

    @cached_property
    def acs_vacancy(self) -> DataFrame:
        return self.table("acs_vacancy")

    @cached_property
    def acs_tenure(self) -> DataFrame:
        return self.table("acs_tenure")

    @cached_property
    def price_index(self) -> DataFrame:
        return self.table("price_index")

    @cached_property
    def state_divisions(self) -> DataFrame:
        return self.table("state_divisions")
