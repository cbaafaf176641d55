"""Publishing, restartable refresh, the month-end stream, ingest accounting and the
approximate reports, on the smallest dataset."""

from __future__ import annotations

import datetime as dt
import math
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from hearth import queries
from hearth.operators.grid import grid_cells
from hearth.plans import publish as pub
from hearth.plans.history import month_end_values
from hearth.sources.sinks import VersionedTable, publish_table, write_parquet
from hearth.sources.tables import read_table
from hearth.streaming.month_end import current_month_end, run_month_end_stream
from tests.compare import same_rows, spark_rows


def _rows(df, drop=()):
    return spark_rows(df, [c for c in df.columns if c not in drop])


def test_versioned_table_replaces_whole_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest() is None
    table.replace(spark.range(3).toDF("x"), note="one")
    table.replace(spark.range(5).toDF("x"), note="two")
    assert table.latest()["note"] == "two"
    assert sorted(r.x for r in table.read().collect()) == [0, 1, 2, 3, 4]


@pytest.fixture(scope="module")
def moving_root(spark, small_root, tmp_path_factory):
    """A copy of the smallest dataset whose files can be replaced."""
    root = tmp_path_factory.mktemp("moving") / "data"
    shutil.copytree(small_root, root)
    root.chmod(0o755)
    return root


def _value(df) -> tuple:
    return df.agg(F.count("*"), F.round(F.sum("agg_AVM_tot"), -3)).first()


def test_refresh_follows_its_inputs(spark, small_root, moving_root):
    """Stops, restarts and returns to earlier inputs all leave every table at the current ones."""
    root = str(moving_root)
    with pytest.raises(pub.RefreshStopped):
        pub.monthly_refresh(spark, root, stop_after="fact")
    with pytest.raises(pub.RefreshStopped):
        pub.monthly_refresh(spark, root, stop_after="warehouse_by_day")
    first = _value(pub.monthly_refresh(spark, root))
    other = spark.newSession()
    names = {r: pub.relation_name(root, r) for r in ("staging", "mart", "warehouse", "partitioned")}
    assert _value(other.table(names["mart"])) == _value(other.table(names["staging"])) == first

    index, saved = moving_root / "price_index.parquet", moving_root / "saved"
    index.rename(saved)
    doubled = spark.read.parquet(str(saved)).withColumn("value", F.when(F.col("value") == ".", ".").otherwise((2 * F.expr("try_cast(value as double)")).cast("string")))
    doubled.write.parquet(str(index))
    second = _value(pub.monthly_refresh(spark, root))
    assert second[0] == first[0] and second[1] == pytest.approx(first[1] / 2, rel=1e-6)
    index.rename(moving_root / "doubled")
    saved.rename(index)
    assert _value(pub.monthly_refresh(spark, root)) == first
    assert {other.table(n).count() for n in names.values()} == {first[0]}
    assert _value(other.table(names["mart"])) == _value(other.table(names["staging"])) == first


@pytest.mark.parametrize("parts", [[], ["day"]])
def test_readers_by_name_always_find_one_whole_version(spark, tmp_path, parts):
    """A reader in a loop meets neither a missing nor an empty nor a mixed table while versions are swapped."""
    name, seen, done = f"swapped_{len(parts)}", [], threading.Event()
    versions = [spark.range(100 + v).select("id", F.lit(v).alias("version"), (F.col("id") % (2 + v)).alias("day")) for v in range(6)]
    for v, rows in enumerate(versions):
        write_parquet(rows, str(tmp_path / str(v)), partition_by=parts)
    publish_table(spark, name, str(tmp_path / "0"), versions[0].schema, parts)

    def read() -> None:
        while not done.is_set():
            try:
                seen.append(tuple(spark.newSession().table(name).agg(F.min("version"), F.max("version"), F.count("*"), F.max("day")).first()))
            except Exception as error:  # kept for the assertion below, since a thread's errors are lost
                seen.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for v, rows in [*enumerate(versions), *enumerate(versions)]:
        got = publish_table(spark, name, str(tmp_path / str(v)), rows.schema, parts)
        assert tuple(got.agg(F.min("version"), F.max("version"), F.count("*")).first()) == (v, v, 100 + v)
    done.set()
    reader.join()
    assert len(seen) > 3 and set(seen) <= {(v, v, 100 + v, 1 + v) for v in range(6)}
    wider = publish_table(spark, name, str(tmp_path / "0"), versions[0].withColumn("more", F.lit(1)).schema, parts)
    assert wider.where("more is null").count() == 100


def test_relations_agree(spark, small_root):
    rows = queries.published_relations(spark, small_root).collect()
    assert [(r.relation, r.kind, r.column_count) for r in rows] == [("warehouse", "table", 26), ("partitioned", "table", 26), ("staging", "view", 25), ("mart", "table", 35)]
    assert len({(r.row_count, r.first_date, r.last_date, round(r.wealth_total, 0)) for r in rows}) == 1


def test_scenarios_leave_the_default_alone(spark, small_root):
    before = queries.valuation_fact(spark, small_root).count()
    got = queries.valuation_scenarios(spark, small_root)
    rollup = queries.wealth_rollup(spark, small_root).where("level = 'state'")
    assert got.where("scenario = 'default'").count() == rollup.count()
    single = got.where("scenario = 'single_family'").agg(F.min("date"), F.max("date"), F.sum("avm_mf"), F.count("*")).first()
    assert str(single[0]) >= "2015-01-01" and str(single[1]) <= "2019-12-31" and single[2] == 0 and single[3] > 0
    assert queries.warehouse_load(spark, small_root).count() == before


def test_mart_is_ordered_and_staging_typed(spark, small_root):
    mart = queries.core_mart(spark, small_root)
    keys = [(r.date, r.zip_code or "") for r in mart.select("date", "zip_code").collect()]
    assert keys == sorted(keys)
    staged = queries.staging_view(spark, small_root)
    assert dict(staged.dtypes)["date"] == "timestamp_ntz"
    assert len(staged.columns) == 25
    assert staged.count() == queries.valuation_fact(spark, small_root).count()


def test_warehouse_names_are_safe(spark, small_root):
    loaded = queries.warehouse_load(spark, small_root)
    assert "YoY___change" in loaded.columns
    assert "Total_estimated_single_family_owner_occupied" in loaded.columns
    assert all(c.replace("_", "").isalnum() for c in loaded.columns)


def test_month_end_stream_resumes_across_batches(spark, small_root, tmp_path):
    history = read_table(spark, small_root, "value_history")
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    parts = history.withColumn("_part", (F.abs(F.xxhash64("region_id", "date")) % 4).cast("int"))

    def land(i: int) -> None:
        parts.where(F.col("_part") == i).drop("_part").repartition(2).write.mode("append").parquet(landing)

    land(0)
    run_month_end_stream(spark, landing, state, max_files_per_trigger=1)
    partial = current_month_end(spark, state)
    assert same_rows(_rows(partial), _rows(month_end_values(parts.where(F.col("_part") == 0).drop("_part"))))
    for i in (1, 2, 3):
        land(i)
    run_month_end_stream(spark, landing, state, max_files_per_trigger=1)
    run_month_end_stream(spark, landing, state, max_files_per_trigger=1)
    streamed = current_month_end(spark, state)
    assert same_rows(_rows(streamed), _rows(month_end_values(history)))


def test_change_log_is_folded_into_snapshots(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rows = [[("ZSFH", "1", dt.date(2020, 1, 10 + k), float(k)), ("ZSFH", str(k), dt.date(2020, 2, 1), 1.0)] for k in range(6)]
    for k, some in enumerate(rows):
        spark.createDataFrame(some, "indicator_id string, region_id string, date date, value double").coalesce(1).write.mode("append").parquet(landing)
        run_month_end_stream(spark, landing, state, snapshot_batches=2)
        panel = current_month_end(spark, state)
        assert {tuple(r) for r in panel.collect()} == {("ZSFH", "1", rows[k][0][2], float(k))} | {r[1] for r in rows[:k + 1]}
        logs = {f.split("/state/")[1].split("/")[0] for f in panel.inputFiles()}
        assert len(logs) <= 2 and len({f.rsplit("/", 1)[0] for f in panel.inputFiles()}) <= 3
    assert "snapshots" in logs and "changes" not in logs
    assert not (tmp_path / "state" / "checkpoint" / "state").exists()  # the panel is not held a second time in a state store


def test_stream_job_equals_batch_month_end(spark, small_root):
    streamed = queries.history_stream_month_end(spark, small_root)
    again = queries.history_stream_month_end(spark, small_root)
    batch = queries.month_end_values(spark, small_root)
    assert same_rows(_rows(streamed), _rows(batch))
    assert same_rows(_rows(again), _rows(batch))


def test_stream_reads_exports_of_several_files(spark, small_root, tmp_path):
    history = read_table(spark, small_root, "value_history")
    history.repartition(3).write.parquet(str(tmp_path / "value_history.parquet"))
    history.limit(9).withColumn("value", F.lit(-1.0)).write.parquet(str(tmp_path / "value_history.parquet.old"))  # not part of the export
    assert same_rows(_rows(queries.history_stream_month_end(spark, str(tmp_path))), _rows(month_end_values(history)))


def test_grid_cells_come_from_many_tasks(spark):
    panel = spark.range(3000).selectExpr("cast(id as string) as zip", "date_add(date'2020-01-31', cast(id % 5 as int)) as date", "'A' as kind")
    cells = grid_cells(panel, ["date", "kind"], "zip")
    assert cells.count() == 15000 and cells.groupBy(F.spark_partition_id()).count().count() > 4


def test_ingest_accounts_for_every_row(spark, small_root):
    valid = queries.history_ingest(spark, small_root)
    quarantined = pub.read_quarantine(spark, small_root)
    history = read_table(spark, small_root, "value_history")
    counts = history.groupBy(*history.columns).count()
    repeats = counts.join(valid, [counts[c].eqNullSafe(valid[c]) for c in history.columns], "left_semi").agg(F.sum(F.col("count") - 1)).first()[0]
    assert valid.count() + repeats + quarantined.count() == history.count()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null date", "missing value", "unknown indicator", "unknown region"}
    assert valid.where(F.col("date").isNull() | F.col("value").isNull() | F.isnan("value")).count() == 0


def test_approximate_zip_counts(spark, small_root):
    approx = {(r.state, r.date): r.zips_estimate for r in queries.approx_distinct_zips(spark, small_root).collect()}
    panel = queries.monthly_panel(spark, small_root)
    exact = (
        panel.where(F.col("value").isNotNull() & F.col("state").isNotNull())
        .groupBy("state", "date").agg(F.countDistinct("zip_code").alias("n")).collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        est = approx[(r.state, r.date)]
        if r.n <= 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.02 * r.n


def test_approximate_median_rank(spark, small_root):
    got = {(r.state, r.date): (r.median_value, r.n) for r in queries.approx_state_value_median(spark, small_root).collect()}
    panel = queries.monthly_panel(spark, small_root).where(
        (F.col("indicator_id") == "ZSFH") & F.col("value").isNotNull() & F.col("state").isNotNull()
    )
    groups: dict = {}
    for r in panel.select("state", "date", "value").collect():
        groups.setdefault((r.state, r.date), []).append(r.value)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        median, n = got[key]
        assert n == len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
