"""Per-fleet reports compared with their SQL statements, on regular and on odd tables."""

from __future__ import annotations

import pytest

from tripspark.plans import fleet_reports as fr
from sql_check import assert_same_rows

REPORTS = [
    (fr.distance_bands_by_month_query, fr.DISTANCE_BANDS_BY_MONTH_SQL),
    (fr.longest_trip_per_day_query, fr.LONGEST_TRIP_PER_DAY_SQL),
    (fr.top_pickup_zones_per_day_query, fr.TOP_PICKUP_ZONES_PER_DAY_SQL),
    (fr.largest_tip_zone_per_pickup_query, fr.LARGEST_TIP_ZONE_PER_PICKUP_SQL),
    (fr.revenue_by_zone_month_query, fr.REVENUE_BY_ZONE_MONTH_SQL),
    (fr.od_matrix_month_query, fr.OD_MATRIX_MONTH_SQL),
    (fr.hourly_pickup_profile_query, fr.HOURLY_PICKUP_PROFILE_SQL),
    (fr.daily_fleet_summary_query, fr.DAILY_FLEET_SUMMARY_SQL),
    (fr.trip_duration_percentiles_by_zone_query, fr.TRIP_DURATION_PERCENTILES_BY_ZONE_SQL),
    (fr.borough_revenue_share_query, fr.BOROUGH_REVENUE_SHARE_SQL),
    (fr.payment_type_mix_query, fr.PAYMENT_TYPE_MIX_SQL),
    (fr.tip_rate_by_zone_query, fr.TIP_RATE_BY_ZONE_SQL),
    (fr.fleet_monthly_comparison_query, fr.FLEET_MONTHLY_COMPARISON_SQL),
    (fr.zone_revenue_rank_in_borough_query, fr.ZONE_REVENUE_RANK_IN_BOROUGH_SQL),
    (fr.borough_od_matrix_query, fr.BOROUGH_OD_MATRIX_SQL),
    (fr.weekday_hour_heatmap_query, fr.WEEKDAY_HOUR_HEATMAP_SQL),
    (fr.fare_per_mile_by_month_query, fr.FARE_PER_MILE_BY_MONTH_SQL),
    (fr.cumulative_daily_revenue_query, fr.CUMULATIVE_DAILY_REVENUE_SQL),
    (fr.vendor_monthly_stats_query, fr.VENDOR_MONTHLY_STATS_SQL),
    (fr.implied_speed_outliers_query, fr.IMPLIED_SPEED_OUTLIERS_SQL),
    (fr.busiest_hour_per_zone_query, fr.BUSIEST_HOUR_PER_ZONE_SQL),
    (fr.zone_month_over_month_query, fr.ZONE_MONTH_OVER_MONTH_SQL),
    (fr.rolling_7day_pickups_query, fr.ROLLING_7DAY_PICKUPS_SQL),
    (fr.top_routes_per_month_query, fr.TOP_ROUTES_PER_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_report_matches_sql(spark, request, query, sql, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(query(spark, f), f, sql)


def test_reports_use_no_python_udf_or_cartesian(spark, folder):
    for query, _ in REPORTS:
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan, query.__name__


def test_exact_percentiles_split_a_hot_group(spark):
    from fractions import Fraction

    import numpy as np
    from pyspark.sql import functions as F

    # One group holds nearly all rows, with many distinct values spread over many partitions.
    df = spark.range(20000).select(
        F.when(F.col("id") % 50 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
        ((F.col("id") * 7919) % 5003).alias("v"),
    ).repartition(16)
    got = {r.g: (r.n, r.p50, r.p90) for r in fr.exact_percentiles(
        df, ["g"], "v", {"p50": Fraction(1, 2), "p90": Fraction(9, 10)}, "n").collect()}
    ids = np.arange(20000)
    for g, mask in (("hot", ids % 50 != 0), ("cold", ids % 50 == 0)):
        values = np.sort((ids[mask] * 7919) % 5003)
        n = len(values)
        want = (n, values[-(-n // 2) - 1], values[-(-9 * n // 10) - 1])
        assert got[g] == want
