"""The ZIP geography dimension and the lookups it is built from.

Lookups keyed by a fixed domain (counties, metro areas, known target codes) are
broadcast; lookups with one row per ZIP grow with coverage and are joined with plain
joins that adaptive execution turns into broadcasts when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import regions as R
from hearth.operators.dedup import dominant_mapping, keep_first
from hearth.operators.joins import broadcast_lookup

#: Crosswalk types used: 2 maps a ZIP to a county, 3 to a metro area (CBSA).
COUNTY_XWALK = 2
CBSA_XWALK = 3
#: Size-rank threshold of the metro list: a threshold on the stored rank, not a row limit.
TOP_METRO_RANK = 100


def parse_regions(catalog: DataFrame) -> DataFrame:
    """Parse each region description into ZIP, state, county, city and metro by region type.

    ``zip`` rows: ZIP = leftmost five digits; state = first known state code token;
    county = first token containing "county"; city = last token when there are 4 or 5;
    metro = third token when there are more than 3 and it is not a county.  ``state``
    rows copy the description into ``state``.  ``metro`` rows: metro = first token, state
    = second token only when there are exactly two.  Other types get nulls.
    """
    tokenized = catalog.select("region_id", "region_type", "region", R.tokens(F.col("region")).alias("_t"))
    t = F.col("_t")
    rtype = F.col("region_type")
    is_zip, is_state, is_metro = rtype == "zip", rtype == "state", rtype == "metro"
    return tokenized.select(
        "region_id",
        "region_type",
        "region",
        F.when(is_zip, R.zip_of(F.col("region"))).alias("zip_code"),
        F.when(is_zip, R.state_of(t))
        .when(is_state, F.col("region"))
        .when(is_metro, R.metro_state_of(t))
        .alias("state"),
        F.when(is_zip, R.county_of(t)).alias("county"),
        F.when(is_zip, R.city_of(t)).alias("city"),
        F.when(is_zip, R.metro_of(t)).when(is_metro, R.metro_name_of(t)).alias("metro"),
    )


def zip_dominant(crosswalk: DataFrame, xwalk_type: int) -> DataFrame:
    """One row per ZIP of a crosswalk type: the target holding the largest address share.

    A null ratio loses to any number; ties and all-null ZIPs go to the smallest geoid.
    """
    rows = crosswalk.where(F.col("xwalk_type") == xwalk_type).select(
        "zip", "geoid", "state", F.when(~F.isnan("tot_ratio"), F.col("tot_ratio")).alias("_w"), "tot_ratio"
    )
    return dominant_mapping(rows, "zip", "_w", "geoid").select("zip", "geoid", "state", "tot_ratio")


def cbsa_names(delineation: DataFrame) -> DataFrame:
    """Distinct metro-area code and title pairs among central counties."""
    return (
        delineation.where(F.col("central_outlying_county") == "Central")
        .select("cbsa_code", "cbsa_title")
        .distinct()
    )


def county_names(county_codes: DataFrame) -> DataFrame:
    """Five-digit county code (state code followed by county code) with state, name and class."""
    return county_codes.select(
        R.fips_code(F.col("stateFP"), F.col("countyFP")).alias("stcountyFP"), "state", "county", "classFP"
    )


def rurality_codes(ruca: DataFrame) -> DataFrame:
    """ZIP to primary rurality code; the not-coded value 99 is kept."""
    return ruca.select(F.col("ZIP_CODE").alias("zip_code"), "RUCA1")


def top_metros(metro_map: DataFrame, max_rank: int = TOP_METRO_RANK) -> DataFrame:
    """Metros with stored size rank at most ``max_rank``, with the name stem and state list."""
    return metro_map.where(F.col("SizeRank") <= max_rank).select(
        "RegionID", "SizeRank", "RegionName", "RegionType", "StateName", "MSAStateName",
        R.name_stem(F.col("RegionName")).alias("msa_split"),
        R.parse_code_list(F.col("MSAStateName")).alias("states"),
    )


def metro_matches(dominant_cbsa: DataFrame, names: DataFrame, metros: DataFrame) -> DataFrame:
    """Full outer match of ZIPs to top metros on (title stem, state).

    ZIP side: each ZIP's dominant metro area with its title (one row per title) and the
    title cut at the first ``-`` or ``,``.  Metro side: one row per listed state (an
    empty list keeps one row with a null state).  Nulls never match.  Keeps the metro's
    ``RegionID`` so that callers can break ties.
    """
    left = dominant_cbsa.join(
        broadcast_lookup(names), dominant_cbsa["geoid"] == names["cbsa_code"], "left"
    ).select(
        "zip", "state", "cbsa_title", R.title_stem(F.col("cbsa_title")).alias("_cbsa_split")
    )
    right = metros.select(
        "RegionID",
        F.col("RegionName").alias("metro"),
        F.col("StateName").alias("metro_state"),
        F.col("SizeRank").alias("size_rank"),
        F.col("msa_split").alias("_msa_split"),
        F.explode_outer("states").alias("_msa_state"),
    )
    # A full outer join written as its two halves: the metro list is a short fixed
    # reference (ranks up to 100), so it is broadcast to the ZIP rows, which are never
    # shuffled however many of them share one metro; metro rows that match no ZIP are
    # found against the distinct ZIP-side keys, a set bounded by the metro areas.
    out_cols = ["zip", "state", "cbsa_title", "metro", "metro_state", "size_rank", "RegionID"]
    cond = (left["_cbsa_split"] == right["_msa_split"]) & (left["state"] == right["_msa_state"])
    zip_side = left.join(broadcast_lookup(right), cond, "left").select(*out_cols)
    keys = left.select(F.col("_cbsa_split").alias("_k_split"), F.col("state").alias("_k_state")).distinct()
    unmatched = right.join(
        keys, (right["_msa_split"] == keys["_k_split"]) & (right["_msa_state"] == keys["_k_state"]), "left_anti"
    ).select(
        F.lit(None).cast("string").alias("zip"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("cbsa_title"), "metro", "metro_state", "size_rank", "RegionID",
    )
    return zip_side.unionByName(unmatched)


def geography_dimension(regions: DataFrame, crosswalk: DataFrame, delineation: DataFrame,
                        county_codes: DataFrame, metro_map: DataFrame, ruca: DataFrame) -> DataFrame:
    """The ZIP geography: one row per ZIP region and per crosswalk ZIP without a region.

    ZIP regions are matched to the metro-area crosswalk on their parsed ZIP; the ZIP,
    state, county and metro come from the crosswalks, only the city from the region
    description.  A region whose ZIP is absent from the crosswalk keeps its row with
    null ZIP columns.
    """
    parsed = parse_regions(regions.where(F.col("region_type") == "zip")).select("region_id", "zip_code", "city")
    dominant_cbsa = zip_dominant(crosswalk, CBSA_XWALK)
    base = parsed.join(
        dominant_cbsa.select("zip", "state"), parsed["zip_code"] == dominant_cbsa["zip"], "full"
    ).select("region_id", F.col("zip").alias("zip_code"), "state", "city")

    counties = county_names(county_codes)
    county_of_zip = (
        zip_dominant(crosswalk, COUNTY_XWALK)
        .join(broadcast_lookup(counties), F.col("geoid") == F.col("stcountyFP"), "inner")
        .select(F.col("zip").alias("zip_code"), "county")
    )
    best_metro = keep_first(
        metro_matches(dominant_cbsa, cbsa_names(delineation), top_metros(metro_map))
        .where(F.col("zip").isNotNull() & F.col("metro").isNotNull()),
        ["zip"],
        [F.col("size_rank").asc_nulls_last(), F.col("RegionID").asc_nulls_last()],
    ).select(F.col("zip").alias("zip_code"), "metro", "metro_state", "size_rank")

    return (
        base.join(county_of_zip, "zip_code", "left")
        .join(best_metro, "zip_code", "left")
        .join(rurality_codes(ruca), "zip_code", "left")
        .select(
            "region_id", "metro", "metro_state", F.lit("zip").alias("region_type"), "size_rank",
            "zip_code", "state", "county", "city", "RUCA1",
        )
    )


def geography_gaps(geography: DataFrame) -> DataFrame:
    """Per state, ZIP regions lacking a crosswalk ZIP, county, metro or rurality code,
    and crosswalk ZIPs lacking a region."""
    has_region = F.col("region_id").isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return geography.groupBy("state").agg(
        count_if(has_region).alias("zip_regions"),
        count_if(has_region & F.col("zip_code").isNull()).alias("no_zip"),
        count_if(has_region & F.col("county").isNull()).alias("no_county"),
        count_if(has_region & F.col("metro").isNull()).alias("no_metro"),
        count_if(has_region & F.col("RUCA1").isNull()).alias("no_ruca"),
        count_if(~has_region).alias("crosswalk_only"),
    )


def crosswalk_quality(crosswalk: DataFrame, county_codes: DataFrame, delineation: DataFrame) -> DataFrame:
    """Per crosswalk type: ZIPs, rows, null ratios, tied maxima, ratio sums off one and
    rows whose target code is unknown.

    Computed from aggregations only: (type, ZIP, ratio) counts, then per (type, ZIP),
    then per type, each combined on the map side before its shuffle.
    """
    rows = crosswalk.select(
        "xwalk_type", "zip", "geoid", F.when(~F.isnan("tot_ratio"), F.col("tot_ratio")).alias("ratio")
    )
    known = (
        county_names(county_codes).select(F.lit(COUNTY_XWALK).alias("xwalk_type"), F.col("stcountyFP").alias("geoid"))
        .unionByName(delineation.select(F.lit(CBSA_XWALK).alias("xwalk_type"), F.col("cbsa_code").alias("geoid")))
        .unionByName(rows.sparkSession.createDataFrame([(CBSA_XWALK, "99999")], "xwalk_type int, geoid string"))
        .where(F.col("geoid").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    flagged = rows.join(broadcast_lookup(known), ["xwalk_type", "geoid"], "left")
    per_ratio = flagged.groupBy("xwalk_type", "zip", "ratio").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("unknown"),
    )
    per_zip = per_ratio.groupBy("xwalk_type", "zip").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("ratio").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.max_by("n", "ratio").alias("n_at_max"),
        F.max("ratio").alias("max_ratio"),
        F.sum(F.col("ratio") * F.col("n")).alias("ratio_sum"),
        F.sum("unknown").alias("unknown"),
    )
    has_ratio = F.col("max_ratio").isNotNull()
    return per_zip.groupBy("xwalk_type").agg(
        F.count(F.col("zip")).alias("zips"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("null_rows").cast("long").alias("null_ratio_rows"),
        F.sum(F.when(has_ratio & (F.col("n_at_max") >= 2), 1).otherwise(0)).cast("long").alias("tied_zips"),
        F.sum(
            F.when(has_ratio & ((F.col("ratio_sum") < 0.99) | (F.col("ratio_sum") > 1.01)), 1).otherwise(0)
        ).cast("long").alias("off_sum_zips"),
        F.sum("unknown").cast("long").alias("unknown_geoid_rows"),
    )
