"""Data-quality and publication-log reports compared with their SQL statements."""

from __future__ import annotations

import pytest

from tripspark.plans import data_quality as dq
from tripspark.plans import file_log as fl
from sql_check import assert_same_rows

REPORTS = [
    (dq.stray_month_rows_query, dq.STRAY_MONTH_ROWS_SQL),
    (dq.trip_quality_report_query, dq.TRIP_QUALITY_REPORT_SQL),
    (dq.duplicate_trip_rows_query, dq.DUPLICATE_TRIP_ROWS_SQL),
    (dq.dedupe_trips_query, dq.DEDUPE_TRIPS_SQL),
    (dq.unknown_location_trips_query, dq.UNKNOWN_LOCATION_TRIPS_SQL),
    (dq.fare_component_mismatch_query, dq.FARE_COMPONENT_MISMATCH_SQL),
    (fl.resolve_month_files_query, fl.RESOLVE_MONTH_FILES_SQL),
    (fl.latest_file_versions_query, fl.LATEST_FILE_VERSIONS_SQL),
    (fl.arrival_lag_report_query, fl.ARRIVAL_LAG_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_report_matches_sql(spark, request, query, sql, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(query(spark, f), f, sql)


def test_resolve_month_files_flags_missing_month(spark, folder):
    rows = fl.resolve_month_files_query(spark, folder).where("source_month = '2020-09'").collect()
    assert [(r.file_name, r.present) for r in rows] == [(None, False)]


def test_duplicates_count_null_as_equal(spark):
    rows = [("f", None, 1.0), ("f", None, 1.0), ("f", 2, None), ("g", 2, None)]
    df = spark.createDataFrame(rows, "source_file string, a int, b double")
    got = {r.source_file: (r.rows, r.distinct_rows, r.duplicate_rows, r.max_copies) for r in dq.duplicate_trip_rows(df, "x").collect()}
    assert got == {"f": (3, 2, 1, 2), "g": (1, 1, 0, 1)}


def test_tasks_that_compare_rows_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(dq, "ROWS_TOGETHER", 10)
    rows = [("f", float(i // 2) * (-1) ** i, float("nan")) for i in range(100)] + [("f", 0.0, None), ("f", -0.0, None)]
    df = spark.createDataFrame(rows, "source_file string, a double, b double")
    assert dq.equal_rows_together(df).rdd.getNumPartitions() == 11
    assert dq.dedupe_trips(df).count() == 100
    [found] = dq.duplicate_trip_rows(df, "x").collect()
    assert (found.rows, found.distinct_rows, found.max_copies) == (102, 100, 2)
    assert dq.dedupe_trips(df)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
