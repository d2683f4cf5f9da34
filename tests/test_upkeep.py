"""Upkeep of stored histories. All trips, files and log entries are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripspark.loads.history import YELLOW_FILE_TYPES, YELLOW_HISTORY, conform, read_history
from tripspark.loads.monthly import read_parquet_files
from tripspark.loads.positional import insert_months
from tripspark.loads.reconcile import reconcile
from tripspark.loads.staging import StagingTable
from tripspark.loads.upkeep import apply_corrections, compact_history, reload_corrected
from tripspark.plans import load_audit
from tripspark.sources.csv_text import GREEN_CSV_TYPES
from tripspark.streaming.spells import intervals, joined_spells
from sql_check import assert_same_rows

DAY = datetime(2024, 1, 5)
TRIP = "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, total_amount double"


def trips(spark, month, n, total=1.0):
    rows = [(f"yellow_tripdata_{month}_000.parquet", DAY, DAY, i, i, total) for i in range(n)]
    return spark.createDataFrame(rows, TRIP).withColumn("source_month", F.lit(month))


def history(spark, path, *parts):
    for part in parts:
        conform(part, YELLOW_HISTORY).write.mode("append").partitionBy("source_month").parquet(path)
    return read_history(spark, path, YELLOW_HISTORY)


def files(path, month="*"):
    return sorted(glob.glob(f"{path}/source_month={month}/*.parquet"))


def test_compaction_packs_files_once(spark, tmp_path):
    path = str(tmp_path / "history")
    small = [trips(spark, "2024-01", 7).repartition(7) for _ in range(3)]
    table = history(spark, path, *small, trips(spark, "2024-02", 10).coalesce(1), trips(spark, "2024-03", 25).coalesce(1))
    before, sound = sorted(map(tuple, table.collect()), key=str), files(path, "2024-02")
    report = {r.source_month: tuple(r)[1:] for r in compact_history(spark, path, 10).collect()}
    assert {m: r[1:] for m, r in report.items()} == {"2024-01": (3, 21, 21.0), "2024-02": (1, 10, 10.0), "2024-03": (3, 25, 25.0)}
    assert sorted(map(tuple, read_history(spark, path, YELLOW_HISTORY).collect()), key=str) == before
    assert files(path, "2024-02") == sound
    assert all(spark.read.parquet(f).count() <= 10 for f in files(path))
    now = files(path)
    compact_history(spark, path, 10)
    assert files(path) == now


def test_corrections_touch_their_months_only(spark, tmp_path):
    path = str(tmp_path / "history")
    history(spark, path, trips(spark, "2024-01", 4), trips(spark, "2024-01", 4), trips(spark, "2024-02", 3))
    other = files(path, "2024-02")
    base = {c: None for c in YELLOW_FILE_TYPES} | {"tpep_pickup_datetime": DAY, "tpep_dropoff_datetime": DAY}

    def sent(number, minute, action, zone, total=None, month="2024-01"):
        trip = base | {"PULocationID": zone, "DOLocationID": zone, "total_amount": total}
        return (number, DAY + timedelta(minutes=minute), action, f"yellow_tripdata_{month}_000.parquet", *trip.values())

    rows = [
        sent(1, 0, "correct", 0, 5.0), sent(2, 9, "correct", 0, 6.0), sent(3, 9, "correct", 0, 7.0), sent(4, 1, "void", 1), sent(5, 0, "correct", 1, 9.0),
        sent(6, 0, "correct", 99, 8.0), sent(7, 0, "void", 98), sent(8, 0, "Void", 2), sent(9, 0, "maybe", 2, month="2024-02"),
    ]
    schema = "correction_id long, sent_at timestamp_ntz, action string, source_file string, " + ", ".join(f"{c} {t}" for c, t in YELLOW_FILE_TYPES.items())
    corrections = spark.createDataFrame(rows, schema)
    for _ in range(2):
        assert apply_corrections(spark, path, corrections) == ["2024-01"]
        found = read_history(spark, path, YELLOW_HISTORY).where("source_month = '2024-01'").select("PULocationID", "total_amount")
        assert sorted(map(tuple, found.collect())) == [(0, 7.0), (2, 1.0), (2, 1.0), (3, 1.0), (3, 1.0), (99, 8.0)]
    assert files(path, "2024-02") == other
    assert apply_corrections(spark, path, corrections.limit(0)) == []


def test_corrected_months_reload_once(spark, tmp_path):
    path, ledger = str(tmp_path / "history"), str(tmp_path / "ledger")
    history(spark, path, trips(spark, "2024-01", 2), trips(spark, "2024-02", 2))
    other = files(path, "2024-02")
    name = "yellow_tripdata_{}_000.parquet".format
    log = [(name("2024-01"), 0, "a"), (name("2024-01"), 5, "b"), (name("2024-02"), 0, "c"), (name("2024-03"), 9, "d")]
    arrivals = spark.createDataFrame([(f, "yellow", DAY + timedelta(days=d), c) for f, d, c in log], "file_name string, fleet string, arrived_at timestamp_ntz, checksum string")
    loads = [(name("2024-01"), 1, "a"), (name("2024-02"), 1, "old")]
    spark.createDataFrame([(f, "yellow", DAY + timedelta(days=d), c) for f, d, c in loads], "file_name string, fleet string, loaded_at timestamp_ntz, checksum string").write.parquet(ledger)
    published = trips(spark, "2024-01", 5, 2.0).unionByName(trips(spark, "2024-02", 5, 2.0)).drop("source_month")
    fleets = {"yellow": (published, path, YELLOW_HISTORY)}
    assert reload_corrected(spark, arrivals, ledger, fleets) == [("yellow", "2024-01")]
    assert {r[0]: r[1] for r in read_history(spark, path, YELLOW_HISTORY).groupBy("source_month").count().collect()} == {"2024-01": 5, "2024-02": 2}
    assert files(path, "2024-02") == other
    assert reload_corrected(spark, arrivals, ledger, fleets) == []


def test_months_are_copied_by_position(spark, tmp_path):
    names = list(GREEN_CSV_TYPES)
    swapped = list(names)
    a, b = names.index("PULocationID"), names.index("DOLocationID")
    swapped[a], swapped[b] = swapped[b], swapped[a]
    values = {"lpep_pickup_datetime": "2020-01-02 03:04:05", "PULocationID": "11", "DOLocationID": "22"}

    def write(name, header, *lines):
        text = [",".join(header), *(",".join(values.get(c, "") for c in header) if line is None else line for line in lines)]
        (tmp_path / name).write_text("\n".join(text) + "\n")

    write("green_tripdata_2020-01_000.csv", names, None, "cut,short", None)
    write("green_tripdata_2020-02_000.csv", swapped, None)
    write("green_tripdata_2020-03_000.csv", names[:-1], None)
    write("green_tripdata_2020-04_000.csv", names)
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    report = {r.source_month: (r.rows_written, r.status) for r in insert_months(spark, str(tmp_path), "2020-01", "2020-05", table, bad).collect()}
    assert report == {"2020-01": (2, "loaded"), "2020-02": (1, "loaded"), "2020-03": (0, "rejected"), "2020-04": (0, "loaded"), "2020-05": (None, "missing")}
    found = spark.read.parquet(table)
    assert found.columns == ["index", *names]
    assert sorted(tuple(r) for r in found.select("index", "PULocationID", "DOLocationID").collect()) == [(0, 11, 22), (0, 22, 11), (2, 11, 22)]
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["cut,short"]


def test_files_with_equal_headers_are_staged_together(spark, tmp_path, monkeypatch):
    names = list(GREEN_CSV_TYPES)
    for shard in range(5):
        header = names[::-1] if shard == 3 else names
        (tmp_path / f"green_tripdata_2020-01_00{shard}.csv").write_text("\n".join([",".join(header), *["," * (len(names) - 1)] * shard]) + "\n")
    staged, replace = [], StagingTable.replace
    monkeypatch.setattr(StagingTable, "replace", lambda self, df: staged.append(replace(self, df)))
    report = insert_months(spark, str(tmp_path), "2020-01", "2020-01", str(tmp_path / "table"), str(tmp_path / "bad")).collect()
    assert staged == [0 + 1 + 2 + 4, 3]
    assert sorted((r.file_name[-5], r.rows_written, r.status) for r in report) == [
        ("0", 0, "loaded"), ("1", 1, "loaded"), ("2", 2, "loaded"), ("3", 0, "rejected"), ("4", 4, "loaded"),
    ]
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "table")).collect()) == [0, 0, 0, 1, 1, 2, 3]


def test_parquet_files_of_equal_columns_share_a_scan(spark, tmp_path):
    for month in range(1, 7):
        kind = "long" if month % 3 else "double"
        row = spark.range(month).select(F.col("id").cast(kind).alias("passenger_count"))
        pq.write_table(row.toArrow(), tmp_path / f"yellow_tripdata_2024-0{month}_000.parquet")
    paths = sorted(map(str, tmp_path.glob("*.parquet")))
    found = read_parquet_files(spark, paths)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
    counts = {(r.source_file, r.source_month): r.n for r in found.groupBy("source_file", "source_month").agg(F.count("passenger_count").alias("n")).collect()}
    assert counts == {(os.path.basename(path), f"2024-0{i}"): i for i, path in enumerate(paths, 1)}


def test_dropping_a_missing_staging_table_fails(spark):
    table = StagingTable(spark)
    with pytest.raises(FileNotFoundError):
        table.drop()
    table.replace(spark.range(3))
    assert table.replace(spark.range(2).withColumnRenamed("id", "other")) == 2 and table.read().columns == ["other"]
    table.drop()
    assert not os.path.exists(table.path)


def test_reconciling_counts_repeats(spark, tmp_path):
    make = lambda rows: spark.createDataFrame(rows, "source_month string, a int")
    published = make([("1", 1), ("1", 1), ("1", None), ("2", 5), ("3", 7)])
    loaded = make([("1", 1), ("1", None), ("1", None), ("1", None), ("3", 7), ("4", 0)])
    found = {r[0]: tuple(r)[1:] for r in reconcile(published, loaded, str(tmp_path / "differences")).collect()}
    assert found == {"1": (3, 4, 1, 2), "2": (1, 0, 1, 0), "3": (1, 1, 0, 0), "4": (0, 1, 0, 1)}
    stored = {(r.source_month, r.a, r.difference, r.rows) for r in spark.read.parquet(str(tmp_path / "differences")).collect()}
    assert stored == {("1", 1, "missing", 1), ("1", None, "extra", 2), ("2", 5, "missing", 1), ("4", 0, "extra", 1)}


def test_spells_join_when_late_pickups_arrive(spark):
    draw = random.Random(2)
    minutes = [draw.randrange(0, 3000) for _ in range(250)] + [5000, 5015, 5029]
    picked = sorted(DAY + timedelta(minutes=m) for m in minutes)
    spells = []
    for at in picked:
        if spells and at - spells[-1][1] < timedelta(minutes=15):
            spells[-1][1:] = [at, spells[-1][2] + 1]
        else:
            spells.append([at, at, 1])
    df = spark.createDataFrame([(1, at) for at in picked], "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    assert sorted(list(r)[1:] for r in joined_spells(intervals(df)).collect()) == spells
    assert joined_spells(intervals(df.limit(0))).collect() == []


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_audit_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(load_audit.audit_loaded_versions_query(spark, folder), folder, load_audit.AUDIT_LOADED_VERSIONS_SQL)


def test_audit_of_versions_that_come_back(spark, tmp_path):
    draw = random.Random(6)
    times = lambda: DAY + timedelta(hours=draw.randrange(12))
    pairs = lambda n: [(f"f{draw.randrange(3)}", "green", times(), draw.choice("abc")) for _ in range(n)]
    spark.createDataFrame(pairs(40), "file_name string, fleet string, loaded_at timestamp_ntz, checksum string").coalesce(1).write.parquet(str(tmp_path / "history_loads.parquet"))
    spark.createDataFrame(pairs(20), "file_name string, fleet string, arrived_at timestamp_ntz, checksum string").coalesce(1).write.parquet(str(tmp_path / "file_arrivals.parquet"))
    con = duckdb.connect()
    for name in ("history_loads", "file_arrivals"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    want = sorted(con.execute(load_audit.AUDIT_LOADED_VERSIONS_SQL).fetchall(), key=str)
    assert sorted(map(tuple, load_audit.audit_loaded_versions_query(spark, str(tmp_path)).collect()), key=str) == want
