"""Round trips through the landed-file readers and writers, on small files written here.

Every value below is made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.plans.ingest import SOURCE_SHAPES, DamagedSources, ingest_sources, load_delivery, quarantine, source_table
from hearth.sources import files
from hearth.sources.schemas import COUNTY_CODES, REGION_CATALOG, VALUE_HISTORY
from hearth.sources.sinks import publish_view, write_parquet, write_partitioned


def test_catalog_csv_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "regions.csv"
    path.write_text("region_id,region_type,region\n00123,zip,00123; MA\n7,state,CA\n")
    got = {r.region_id: r.region for r in files.read_catalog(spark, str(path), REGION_CATALOG).collect()}
    assert got == {"00123": "00123; MA", "7": "CA"}


def test_headerless_delimited(spark, tmp_path):
    path = tmp_path / "counties.txt"
    path.write_text("MA,25,001,Elm County,H1\nMA,25,003,\"Oak, North County\",H4\n")
    rows = files.read_delimited(spark, str(path), COUNTY_CODES).collect()
    assert [(r.stateFP, r.countyFP, r.county) for r in rows] == [("25", "001", "Elm County"), ("25", "003", "Oak, North County")]


def test_json_records(spark, tmp_path):
    path = tmp_path / "xwalk.json"
    doc = {"data": {"results": [{"zip": "00101", "geoid": "47001", "tot_ratio": 0.7, "state": "TN"},
                                {"zip": "00101", "geoid": "47003", "tot_ratio": 0.3, "state": "TN"}]}}
    path.write_text(json.dumps(doc))
    schema = T.StructType([T.StructField("zip", T.StringType()), T.StructField("geoid", T.StringType()),
                           T.StructField("state", T.StringType()), T.StructField("tot_ratio", T.DoubleType())])
    rows = files.read_json_records(spark, str(path), "data.results", schema).orderBy("geoid").collect()
    assert [(r.zip, r.geoid, r.tot_ratio) for r in rows] == [("00101", "47001", 0.7), ("00101", "47003", 0.3)]


def test_json_records_are_read_once(spark, tmp_path):
    path = tmp_path / "xwalk.json"
    path.write_text(json.dumps({"data": {"results": [{"zip": f"{i:05d}", "tot_ratio": i / 7} for i in range(3000)]}}))
    read = lambda: sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
    schema, before = T.StructType([T.StructField("zip", T.StringType()), T.StructField("tot_ratio", T.DoubleType())]), read()
    rows = files.read_json_records(spark, str(path), "data.results", schema).collect()
    assert [tuple(r) for r in rows] == [(f"{i:05d}", i / 7) for i in range(3000)]
    assert read() - before < 3 * path.stat().st_size


def test_header_array_json_first_duplicate_wins(spark, tmp_path):
    path = tmp_path / "survey.json"
    path.write_text(json.dumps([["NAME", "B1", "B1", "X"], ["ZCTA5 00101", "5", "6", "a"], ["ZCTA5 00102", "-", "7", "b"]]))
    rows = files.read_header_array_json(spark, str(path), ["NAME", "B1", "MISSING"]).orderBy("NAME").collect()
    assert [(r.NAME, r.B1, r.MISSING) for r in rows] == [("ZCTA5 00101", "5", None), ("ZCTA5 00102", "-", None)]


def test_header_array_json_over_many_lines(spark, tmp_path):
    (tmp_path / "survey.json").write_text(json.dumps([["NAME", "B1"], ["a\nb", None], ["", "5"]], indent=1))
    rows = files.read_header_array_json(spark, str(tmp_path), ["NAME", "B1"]).collect()
    assert [tuple(r) for r in rows] == [("a\nb", None), ("", "5")]


def test_delimited_text_survives(spark, tmp_path):
    texts = ["", None, " outer ", "a,b", 'say ""hi""', "two\r\nlines\n", "007", "\\"]
    (tmp_path / "c.csv").write_bytes("".join(f'CA,06,{"" if t is None else f'"{t}"'},x,H1\n' for t in texts).encode())
    rows = files.read_delimited(spark, str(tmp_path), COUNTY_CODES, line_breaks=True).collect()
    assert [r.countyFP for r in rows] == [t and t.replace('""', '"') for t in texts]
    assert {r.stateFP for r in rows} == {"06"}


def test_ingest_publishes_typed_tables_with_totals(spark, tmp_path):
    land = {"zip_crosswalk": {"data": {"results": [{"zip": "00101", "tot_ratio": 0.5, "xwalk_type": 2}, {"zip": "", "tot_ratio": None}]}},
            "price_index": {"observations": [{"date": "2020-01-01", "value": "."}]}, "acs_vacancy": [["NAME", "vintage"], ["ZCTA5 00101", 2021]], "acs_tenure": [["NAME"]]}
    for name in SOURCE_SHAPES:
        (tmp_path / name).mkdir()
        (tmp_path / name / "0").write_text(json.dumps(land[name]) if name in land else "RegionID\tSizeRank\n7\t\n" if name == "metro_map" else "")
    got = {r.source: tuple(r)[1:] for r in ingest_sources(spark, str(tmp_path)).collect()}
    assert got == {"zip_crosswalk": (2, 14, 5), "price_index": (1, 2, 11), "acs_vacancy": (1, 18, 11), "metro_map": (1, 5, 0),
                   "acs_tenure": (0, 0, 0), "county_codes": (0, 0, 0), "region_catalog": (0, 0, 0), "indicator_catalog": (0, 0, 0)}


def test_damaged_files_never_replace_a_table(spark, tmp_path):
    # Deliveries and their damage are made up for this test.
    index, header = {"observations": [{"date": "2020-01-01", "value": "1"}]}, ["NAME", "vintage"]
    sound = {"price_index": json.dumps(index), "acs_tenure": json.dumps([header, ["a", 1], ["b", 2]]), "county_codes": 'CA,06,001,"x,\ny",H1\n', "metro_map": "RegionID\tSizeRank\n7\t1\n"}
    damage = [("price_index", sound["price_index"][:-20], "incomplete"), ("price_index", '{"error": "busy"}', "incomplete"), ("price_index", "", "incomplete"),
              ("acs_tenure", sound["acs_tenure"][:-4], "incomplete"), ("acs_tenure", json.dumps([header, ["a", 1, "more"]]), "fields"), ("acs_tenure", "[]", "incomplete"),
              ("county_codes", "CA,06,001,x,H1\nCA,06,001,x,H1,\n", "fields"), ("county_codes", 'CA,06,001,"x,H1\nCA,06,002,y,H1\n', "incomplete"), ("metro_map", "a\n" + "1\t" * 9 + "\n", "fields")]

    def load(name: str, files: dict) -> dict:
        for source, texts in files.items():
            (tmp_path / name / source).mkdir(parents=True)
            for i, text in enumerate(texts):
                (tmp_path / name / source / str(i)).write_text(text)
        return {r.source: tuple(r)[1:] for r in load_delivery(spark, str(tmp_path / name), str(tmp_path / "tables"), files).collect()}

    assert load("first", {s: [text] for s, text in sound.items()}) == {s: ("replaced", None, 2 if s == "acs_tenure" else 1) for s in sound}
    before = {s: source_table(spark, str(tmp_path / "tables"), s).current_path() for s in sound}
    for k, (source, text, reason) in enumerate(damage):
        assert load(f"damaged{k}", {source: [sound[source], text]}) == {source: ("kept", reason, 2 if source == "acs_tenure" else 1)}, text
        assert source_table(spark, str(tmp_path / "tables"), source).current_path() == before[source]
        found = quarantine(spark, str(tmp_path / "tables"), source).read().collect()
        assert [(r.file.rsplit("/", 1)[1], r.reason) for r in found] == [("1", reason)], text
    assert load("good", {s: [text, text] for s, text in sound.items()}) == {s: ("replaced", None, 4 if s == "acs_tenure" else 2) for s in sound}


def test_ingest_stops_at_damaged_files(spark, tmp_path):
    for name in SOURCE_SHAPES:
        (tmp_path / name).mkdir()
        (tmp_path / name / "0").write_text('{"observations": [' if name == "price_index" else '{"data": {"results": []}}' if name == "zip_crosswalk" else '[["NAME"]]' if "acs" in name else "")
    with pytest.raises(DamagedSources, match="price_index"):
        ingest_sources(spark, str(tmp_path))


def test_history_scan_filters(spark, tmp_path):
    df = spark.createDataFrame(
        [("ZSFH", "1", None, 1.0), ("ZCON", "2", None, 2.0), ("ZALH", "1", None, 3.0)],
        "indicator_id string, region_id string, date date, value double")
    write_parquet(df, str(tmp_path / "h"))
    regions = spark.createDataFrame([("1",)], "region_id string")
    got = files.read_history(spark, str(tmp_path / "h"), VALUE_HISTORY, ["ZSFH", "ZCON"], regions).collect()
    assert [(r.indicator_id, r.region_id) for r in got] == [("ZSFH", "1")]


def test_partitioned_copy_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(f"{z:05d}", f"2020-0{m}-01", float(z * m)) for z in range(20) for m in (1, 2, 3)],
        "zip_code string, d string, v double").withColumn("date", F.to_date("d")).drop("d")
    write_partitioned(df, str(tmp_path / "p"), "date", "zip_code")
    back = spark.read.parquet(str(tmp_path / "p"))
    assert back.count() == 60
    assert back.where(F.col("date") == F.lit("2020-02-01").cast("date")).count() == 20
    publish_view(spark, "partitioned_copy_check", f"select v from parquet.`{tmp_path / 'p'}` where v > 1")
    assert spark.newSession().table("partitioned_copy_check").count() == 56
