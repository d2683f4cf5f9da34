"""Monthly loads into a history table: one month, a sequence of appends, and range backfills.

Every load first resolves the month's files by name (a month without a file is reported or
fails before anything is written), reads all of a run's files in one scan, and validates before
it writes: a month with a line that does not parse keeps its old rows. Months that pass are
written in one partitioned job; other months of the table are never touched.

* :func:`load_month`       - one month, replacing only that month (or appending)
* :func:`append_months`    - the original publish style: stage, append, drop the staging copy;
                             a rerun duplicates the month
* :func:`backfill_csv`     - every month of an inclusive range of CSV files
* :func:`backfill_parquet` - the same from Parquet files, conforming column types on the way
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.csv_fields import split_fields, strip_cr
from tripspark.functions.trips import months_in_range
from tripspark.loads.history import (
    GREEN_HISTORY,
    PARTITION,
    YELLOW_HISTORY,
    append_rows,
    conform,
    create_if_absent,
    replace_month,
    replace_months,
    rows_per_month,
)
from tripspark.session import materialize, scratch_path
from tripspark.sources.csv_text import GREEN_CSV_TYPES, ordinal_within, parse_lines
from tripspark.sources.monthly_files import list_month_files, read_lines
from tripspark.sources.paths import remove_own_path

GREEN_PREFIX = "green_tripdata_"
YELLOW_PREFIX = "yellow_tripdata_"
# Files whose columns are looked up at the same time.
SCHEMAS_AT_ONCE = 8


class LoadError(RuntimeError):
    """A month could not be loaded: no file, or a line that does not parse."""


def parsed_csv(spark: SparkSession, paths: list[str], types: dict[str, str] = GREEN_CSV_TYPES) -> DataFrame:
    """All lines of the CSV files, parsed by their own headers (see ``parse_lines``)."""
    return parse_lines(read_lines(spark, paths), types, file_count=len(paths))


def _indexed(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """All lines parsed, with their 0-based ``index`` in the file; and each file's columns."""
    lines = read_lines(spark, paths)
    parsed = ordinal_within(parse_lines(lines, file_count=len(paths)), "file_name", "line_no")
    names = lines.where("line_no = 0").select("file_name", split_fields(strip_cr(F.col("line"))).alias("names"))
    return parsed, {r.file_name: r.names for r in names.collect()}


def parsed_by_file(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """All lines parsed, with their 0-based ``index`` in the file, stored by file; and each file's columns.

    A filter on ``file_name`` then reads that file's rows only.
    """
    parsed, names = _indexed(spark, paths)
    stored = scratch_path(spark, "parsed-by-file")
    parsed.write.partitionBy("file_name").parquet(stored)
    return spark.read.schema(parsed.schema).parquet(stored), names


def parsed_by_header(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, list[tuple[list[str], list[str]]]]:
    """As ``parsed_by_file``, but stored by ``header``, the place of the file's columns in the second result.

    That lists ``(columns, file names)`` for each different header, in order of the first file that has it.
    A file without any line has no columns.
    """
    parsed, names = _indexed(spark, paths)
    alike: dict[tuple[str, ...], list[str]] = {}
    for name in sorted(path.rsplit("/", 1)[-1] for path in paths):
        alike.setdefault(tuple(names.get(name, ())), []).append(name)
    places = spark.createDataFrame([(name, i) for i, of_header in enumerate(alike.values()) for name in of_header], "file_name string, header int")
    parsed = parsed.join(F.broadcast(places), "file_name")
    stored = scratch_path(spark, "parsed-by-header")
    parsed.write.partitionBy("header").parquet(stored)
    return spark.read.schema(parsed.schema).parquet(stored), [(list(columns), found) for columns, found in alike.items()]


def file_columns(names: list[str]) -> list[str | Column]:
    """A file's own columns of its parsed rows, in order; columns of an unknown name hold nothing."""
    return [c if c in GREEN_CSV_TYPES else F.lit(None).cast("string").alias(c) for c in names]


def history_rows(parsed: DataFrame, types: dict[str, str] = GREEN_CSV_TYPES) -> DataFrame:
    """The good rows of a parse, as history rows (``source_file``, columns, ``source_month``)."""
    return parsed.where(F.col("error").isNull()).select(
        F.col("file_name").alias("source_file"), *types.keys(), PARTITION
    )


def month_outcomes(parsed: DataFrame) -> dict[str, tuple[int, int]]:
    """``{month: (good rows, error lines)}`` from one aggregate over the parsed lines."""
    agg = parsed.groupBy(PARTITION).agg(
        F.count_if(F.col("error").isNull()).alias("good"), F.count_if(F.col("error").isNotNull()).alias("bad")
    )
    return {r[PARTITION]: (r.good, r.bad) for r in agg.collect()}


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- one month

def load_month(
    spark: SparkSession,
    source_folder: str,
    month: str,
    table_path: str,
    mode: str = "replace",
    prefix: str = GREEN_PREFIX,
) -> DataFrame:
    """Load the CSV files of ``month`` into the history table; returns ``(source_month, rows_loaded)``.

    The table is created if absent. ``mode='replace'`` makes the month hold exactly the files'
    rows (a header-only month becomes empty); ``mode='append'`` adds them to what is there.
    A missing file or a line that does not parse fails the job before anything is written.
    """
    paths = list_month_files(spark, source_folder, prefix, [month])[month]
    if not paths:
        raise LoadError(f"no file for {month} in {source_folder}")
    parsed = materialize(parsed_csv(spark, paths), scratch_path(spark, f"parsed-{month}"))
    good, bad = month_outcomes(parsed).get(month, (0, 0))
    if bad:
        raise LoadError(f"{bad} line(s) of {month} do not parse; the table is unchanged")
    create_if_absent(spark, table_path, GREEN_HISTORY)
    rows = history_rows(parsed)
    if mode == "replace":
        written = replace_month(rows, table_path, month, GREEN_HISTORY)
    elif mode == "append":
        written = append_rows(rows, table_path, GREEN_HISTORY)
    else:
        raise ValueError(f"unknown mode {mode}")
    return _report(spark, [(month, written)], "source_month string, rows_loaded bigint")


# --------------------------------------------------------------------------- appends

def append_months(
    spark: SparkSession,
    source_folder: str,
    months: list[str],
    table_path: str,
    prefix: str = GREEN_PREFIX,
) -> DataFrame:
    """Append each listed month in order, as the original monthly job did.

    Each step stages the month's parsed rows in a scratch folder, appends the staged copy to the
    table as a whole and removes the staging copy. A step whose month has no file or a bad line
    appends nothing; later steps still run. Returns ``(source_month, rows_in_table)`` for every
    month the table holds afterwards, so a month appended twice counts double.
    """
    create_if_absent(spark, table_path, GREEN_HISTORY)
    for month in months:
        paths = list_month_files(spark, source_folder, prefix, [month])[month]
        if not paths:
            continue
        parsed = parsed_csv(spark, paths)
        staging = scratch_path(spark, f"staging-{month}")
        # Stage everything in one pass; only a month whose lines all parse is published.
        parsed.write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)
        if staged.where(F.col("error").isNotNull()).limit(1).count() == 0:
            append_rows(history_rows(staged), table_path, GREEN_HISTORY)
        remove_own_path(spark, staging)
    counts = rows_per_month(spark, table_path, GREEN_HISTORY)
    return counts.select(PARTITION, F.col("rows").alias("rows_in_table"))


# --------------------------------------------------------------------------- CSV backfill

def backfill_csv(
    spark: SparkSession,
    source_folder: str,
    first_month: str,
    last_month: str,
    table_path: str,
    prefix: str = GREEN_PREFIX,
) -> DataFrame:
    """Load every month of ``[first_month, last_month]`` from CSV files in one job.

    Each month is judged on its own: all lines parse - its rows replace the month's rows
    ('loaded'); a bad line - the month keeps its old rows ('failed'); no file - 'missing'.
    Files outside the range are not read. Returns ``(source_month, rows_loaded, status)``.
    """
    months = months_in_range(first_month, last_month)
    files = list_month_files(spark, source_folder, prefix, months)
    present = [p for m in months for p in files[m]]
    parsed = materialize(parsed_csv(spark, present), scratch_path(spark, "parsed-months")) if present else None
    outcomes = month_outcomes(parsed) if present else {}
    loaded = [m for m in months if files[m] and outcomes.get(m, (0, 0))[1] == 0]
    create_if_absent(spark, table_path, GREEN_HISTORY)
    if loaded:
        with_rows = {m for m in loaded if outcomes.get(m, (0, 0))[0] > 0}
        replace_months(history_rows(parsed.where(F.col(PARTITION).isin(loaded))), table_path, loaded, with_rows, GREEN_HISTORY)
    report = []
    for m in months:
        if not files[m]:
            report.append((m, None, "missing"))
        elif m in loaded:
            report.append((m, outcomes.get(m, (0, 0))[0], "loaded"))
        else:
            report.append((m, None, "failed"))
    return _report(spark, report, "source_month string, rows_loaded bigint, status string")


# --------------------------------------------------------------------------- Parquet backfill

def read_parquet_files(spark: SparkSession, paths: list[str], schema=YELLOW_HISTORY) -> DataFrame:
    """Monthly Parquet files conformed to the history table, each row tagged with its file's name and month.

    Months may disagree on a column's type (int versus long, long versus double), which a single scan
    cannot reconcile. So there is one scan for all files of equal columns: a scan for each file would
    make every task report on all of them.
    """
    with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike: dict[str, list[int]] = {}
    for i, found in enumerate(schemas):
        alike.setdefault(found.simpleString(), []).append(i)
    name = F.col("_metadata.file_name")
    tags = name.alias("source_file"), F.regexp_extract(name, r"_(\d{4}-\d{2})_", 1).alias(PARTITION)
    scans = [spark.read.schema(schemas[of[0]]).parquet(*(paths[i] for i in of)) for of in alike.values()]
    return reduce(DataFrame.unionByName, [conform(scan.select("*", *tags), schema) for scan in scans])


def backfill_parquet(
    spark: SparkSession,
    source_folder: str,
    first_month: str,
    last_month: str,
    table_path: str,
    prefix: str = YELLOW_PREFIX,
    schema=YELLOW_HISTORY,
) -> DataFrame:
    """Load every month of ``[first_month, last_month]`` from Parquet files, conforming types.

    A file with a column the table lacks is rejected before anything is written. Present months
    are replaced in one partitioned write; a month with no file is 'missing' and untouched.
    Returns ``(source_month, rows_loaded, status)``.
    """
    months = months_in_range(first_month, last_month)
    files = list_month_files(spark, source_folder, prefix, months)
    loaded = [m for m in months if files[m]]
    create_if_absent(spark, table_path, schema)
    if loaded:
        rows = read_parquet_files(spark, [p for m in loaded for p in files[m]], schema)
        with_rows = {r[PARTITION] for r in rows.select(PARTITION).distinct().collect()}
        replace_months(rows, table_path, loaded, with_rows, schema)
    counts = {r[PARTITION]: r.rows for r in rows_per_month(spark, table_path, schema, loaded).collect()} if loaded else {}
    report = [(m, counts.get(m, 0), "loaded") if files[m] else (m, None, "missing") for m in months]
    return _report(spark, report, "source_month string, rows_loaded bigint, status string")
