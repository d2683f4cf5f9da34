"""Building blocks of the classic questions compared with their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripspark.loads.staging import create_like, insert_by_position
from tripspark.plans import building_blocks as bb
from tripspark.sources.csv_text import parse_lines
from sql_check import assert_same_rows

BLOCKS = [
    (bb.project_alias_query, bb.PROJECT_ALIAS_SQL),
    (bb.filter_time_range_query, bb.FILTER_TIME_RANGE_SQL),
    (bb.filter_trip_within_query, bb.FILTER_TRIP_WITHIN_SQL),
    (bb.filter_calendar_month_query, bb.FILTER_CALENDAR_MONTH_SQL),
    (bb.case_band_query, bb.CASE_BAND_SQL),
    (bb.filter_like_query, bb.FILTER_LIKE_SQL),
    (bb.derived_table_query, bb.DERIVED_TABLE_SQL),
    (bb.inner_equi_join_query, bb.INNER_EQUI_JOIN_SQL),
    (bb.scalar_subquery_filter_query, bb.SCALAR_SUBQUERY_FILTER_SQL),
    (bb.nested_scalar_lookup_query, bb.NESTED_SCALAR_LOOKUP_SQL),
    (bb.conditional_count_query, bb.CONDITIONAL_COUNT_SQL),
    (bb.group_max_query, bb.GROUP_MAX_SQL),
    (bb.group_sum_query, bb.GROUP_SUM_SQL),
    (bb.sort_desc_query, bb.SORT_DESC_SQL),
    (bb.top_k_query, bb.TOP_K_SQL),
    (bb.timestamp_literal_query, bb.TIMESTAMP_LITERAL_SQL),
    (bb.extract_year_month_query, bb.EXTRACT_YEAR_MONTH_SQL),
    (bb.create_table_if_absent_query, bb.CREATE_TABLE_IF_ABSENT_SQL),
    (bb.replace_table_query, bb.REPLACE_TABLE_SQL),
    (bb.append_rows_query, bb.APPEND_ROWS_SQL),
    (bb.insert_select_query, bb.INSERT_SELECT_SQL),
    (bb.drop_staging_table_query, bb.DROP_STAGING_TABLE_SQL),
    (bb.loaded_row_count_query, bb.LOADED_ROW_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", BLOCKS, ids=[q.__name__ for q, _ in BLOCKS])
@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_block_matches_sql(spark, request, query, sql, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(query(spark, f), f, sql)


def test_sort_desc_keeps_order(spark, folder):
    rows = bb.sort_desc_query(spark, folder).collect()
    keys = [(r.revenue is not None, -(r.revenue or 0), r.PULocationID) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2]))


def test_parse_timestamps_keep_wall_clock(spark, folder):
    got = bb.parse_timestamps_query(spark, folder)
    assert dict(got.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"
    good = parse_lines(spark.read.parquet(f"{folder}/green_csv_lines.parquet")).where(F.col("error").isNull())
    assert got.count() == good.count()


def test_insert_goes_by_position(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 2, "2020-01")] * 2, "dropoff int, pickup int, source_month string")
    schema = spark.createDataFrame([], "pickup int, dropoff int, source_month string").schema
    create_like(spark, table, schema)
    assert insert_by_position(rows, table, schema) == 2
    assert [tuple(r) for r in spark.read.schema(schema).parquet(table).collect()] == [(1, 2, "2020-01")] * 2
    with pytest.raises(ValueError):
        insert_by_position(rows.select("source_month", "dropoff", "pickup"), table, schema)
    assert spark.read.parquet(table).count() == 2
