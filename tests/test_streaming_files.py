"""File streams load every published file once, however far apart the files lie."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripspark.loads.history import YELLOW_HISTORY
from tripspark.sources.csv_text import GREEN_CSV_TYPES
from tripspark.streaming import catchup, file_versions, trips

DAY = 86_400
START = 1_700_000_000


@pytest.fixture
def work(tmp_path):
    os.makedirs(tmp_path / "in")
    return str(tmp_path)


def publish(spark, work, month, vendor, day):
    """One made-up yellow trip in a file of ``month`` that was published on ``day``."""
    row = spark.createDataFrame([(vendor, datetime(2024, 1, 1))], "VendorID int, tpep_pickup_datetime timestamp_ntz")
    path = f"{work}/in/yellow_tripdata_{month}_000.parquet"
    row.toPandas().to_parquet(path, coerce_timestamps="us")
    os.utime(path, (START + day * DAY,) * 2)


def test_files_weeks_apart_load_once(spark, work):
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz"
    schema = spark.createDataFrame([], schema).schema

    def run():
        catchup.catchup_parquet(spark, f"{work}/in", schema, f"{work}/out", f"{work}/progress", YELLOW_HISTORY)
        return sorted(r.VendorID for r in spark.read.parquet(f"{work}/out").select("VendorID").collect())

    publish(spark, work, "2024-02", 1, 0)
    publish(spark, work, "2024-03", 2, 30)
    assert run() == [1, 2]
    publish(spark, work, "2024-02", 9, 60)  # republished under its old name
    publish(spark, work, "2024-01", 3, 10)  # late, and older than files already read
    publish(spark, work, "2024-04", 4, 90)
    assert run() == [1, 2, 3, 4]


def test_quarantined_lines_keep_their_numbers(spark, work):
    header = ",".join(GREEN_CSV_TYPES)
    pickup = list(GREEN_CSV_TYPES).index("lpep_pickup_datetime")
    fields = ["" for _ in GREEN_CSV_TYPES]
    fields[pickup] = "2020-01-05 10:00:00"
    good = ",".join(fields)
    with open(f"{work}/in/green_tripdata_2020-01_000.csv", "w") as f:
        f.write("\n".join([header, good, good, "cut,short", good]) + "\n")
    catchup.catchup_csv(spark, f"{work}/in", f"{work}/out", f"{work}/bad", f"{work}/progress")
    assert [r.line_no for r in catchup.read_quarantine(spark, f"{work}/bad").collect()] == [3]
    assert catchup.read_loaded(spark, f"{work}/out").count() == 3
    assert [r.file_name for r in catchup.files_read(spark, f"{work}/progress").collect()] == ["green_tripdata_2020-01_000.csv"]


def test_digest_tells_microseconds_apart(spark):
    rows = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0, us),) for us in (1, 2, 2)], "t timestamp_ntz")
    assert rows.select(trips.row_digest(rows)).distinct().count() == 2
    moments = rows.select(F.col("t").cast("timestamp").alias("t"))
    assert moments.select(trips.row_digest(moments)).distinct().count() == 2


def test_versions_that_arrive_together_are_no_corrections(spark, work):
    at, later = datetime(2024, 1, 1), datetime(2024, 1, 2)
    log = [("f", "green", at, 1, "a"), ("f", "green", at, 1, "b"), ("f", "green", later, 1, "c")]
    spark.createDataFrame(log, file_versions.LOG_SCHEMA).write.mode("append").parquet(f"{work}/in")
    found = file_versions.new_file_versions(spark, f"{work}/in", f"{work}/out", f"{work}/progress")
    assert {r.checksum: r.is_correction for r in found.collect()} == {"a": False, "b": False, "c": True}
