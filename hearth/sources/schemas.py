"""Declared schemas of the landed source tables.

Codes whose leading zeros matter (ZIP, FIPS, region ids) are always text; they are
never inferred.  Survey estimates and the price index arrive as text and are parsed
by the jobs, so a bad cell becomes null instead of failing a whole load.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


VALUE_HISTORY = T.StructType([
    T.StructField("indicator_id", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

REGION_CATALOG = T.StructType(_strings("region_id", "region_type", "region"))

INDICATOR_CATALOG = T.StructType(_strings("indicator_id", "indicator", "category"))

ZIP_CROSSWALK = T.StructType(
    _strings("zip", "geoid")
    + [T.StructField(n, T.DoubleType()) for n in ("res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")]
    + _strings("city", "state")
    + [T.StructField("xwalk_type", T.IntegerType())]
)

CBSA_COUNTIES = T.StructType(_strings(
    "cbsa_code", "metropolitan_division_code", "csa_code", "cbsa_title",
    "metropolitan_micropolitan_statistical_area", "metropolitan_division_title", "csa_title",
    "county_equivalent", "state_name", "fips_state_code", "fips_county_code", "central_outlying_county",
))

COUNTY_CODES = T.StructType(_strings("state", "stateFP", "countyFP", "county", "classFP"))

RUCA_CODES = T.StructType(
    _strings("ZIP_CODE", "STATE", "ZIP_TYPE")
    + [T.StructField("RUCA1", T.IntegerType()), T.StructField("RUCA2", T.DoubleType())]
)

METRO_MAP = T.StructType([
    T.StructField("RegionID", T.LongType()),
    T.StructField("SizeRank", T.IntegerType()),
] + _strings("RegionName", "RegionType", "StateName", "MSAStateName"))

#: Vacancy status estimates B25004_001E..008E (total, for rent, rented not occupied,
#: for sale, sold not occupied, seasonal, migrant, other).
VACANCY_ESTIMATES = [f"B25004_{i:03d}E" for i in range(1, 9)]
#: Tenure by units in structure estimates B25032_001E..023E.
TENURE_ESTIMATES = [f"B25032_{i:03d}E" for i in range(1, 24)]


def _survey(estimates: list[str]) -> T.StructType:
    fields = _strings("NAME", "GEO_ID")
    for est in estimates:
        fields += _strings(est, est[:-1] + "M")
    fields += _strings("zip_code_tabulation_area") + [T.StructField("vintage", T.IntegerType())]
    return T.StructType(fields)


ACS_VACANCY = _survey(VACANCY_ESTIMATES)
ACS_TENURE = _survey(TENURE_ESTIMATES)

PRICE_INDEX = T.StructType(_strings("realtime_start", "realtime_end", "date", "value"))

STATE_DIVISIONS = T.StructType(_strings("state", "region"))

SCHEMAS: dict[str, T.StructType] = {
    "value_history": VALUE_HISTORY,
    "region_catalog": REGION_CATALOG,
    "indicator_catalog": INDICATOR_CATALOG,
    "zip_crosswalk": ZIP_CROSSWALK,
    "cbsa_counties": CBSA_COUNTIES,
    "county_codes": COUNTY_CODES,
    "ruca_codes": RUCA_CODES,
    "metro_map": METRO_MAP,
    "acs_vacancy": ACS_VACANCY,
    "acs_tenure": ACS_TENURE,
    "price_index": PRICE_INDEX,
    "state_divisions": STATE_DIVISIONS,
}
