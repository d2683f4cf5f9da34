"""Parsing monthly CSV files held as text lines.

Input is a DataFrame of ``(file_name, line_no, line)``: one row per line of each file, line 0
being the file's header. It comes either from a stored table of raw lines or from
:func:`tripspark.sources.monthly_files.read_lines`, which numbers the lines of real files.

Each file is read with its own header, so files whose columns come in another order (or that
lack a column) still map values by name. Headers are one row per file; they are broadcast after
a size check and joined to the lines without shuffling the lines. Every line is split, unquoted,
null-token-mapped and typed with built-in expressions; a line that does not parse keeps its raw
text and an ``error`` naming the first bad column (or ``fields`` when the field count is off).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions.csv_fields import (
    FLOAT_TEXT,
    INTEGER_TEXT,
    clean_field,
    infer_kind,
    null_token,
    raw_fields,
    split_fields,
    strip_cr,
    typed_value,
)
from tripspark.functions.trips import file_month
from tripspark.session import cut_lineage
from tripspark.sources.tables import sized_broadcast

# Column types of the green monthly CSV files, in their usual header order.
GREEN_CSV_TYPES: dict[str, str] = {
    "VendorID": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "RatecodeID": "bigint",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
}
GREEN_TIMESTAMPS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")

# Upper bound on the number of files whose headers are broadcast to every task.
MAX_BROADCAST_FILES = 1_000_000


def headers(lines: DataFrame, file_count: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per file: ``file_name``, its header's column names (``_header``) and, for each
    of ``columns``, its 1-based position in that header (``_p0``, ``_p1``, ...; 0 when absent).

    Positions depend only on the header, so they are found once per file, not once per line.
    Broadcast when the number of files is known (``file_count``) or counted to be at most
    ``MAX_BROADCAST_FILES``; otherwise joined by a shuffle.
    """
    head = lines.where(F.col("line_no") == 0).select("file_name", split_fields(strip_cr(F.col("line"))).alias("_header"))
    head = head.select(
        "file_name", "_header",
        *[F.array_position(F.col("_header"), F.lit(n)).cast("int").alias(f"_p{i}") for i, n in enumerate(columns or [])],
    )
    if file_count is not None:
        return F.broadcast(head) if file_count <= MAX_BROADCAST_FILES else head
    return sized_broadcast(head, MAX_BROADCAST_FILES)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing carriage return is dropped."""
    clean = strip_cr(F.col("line"))
    return lines.where((F.col("line_no") >= 1) & (clean != "")).withColumn("_text", clean)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work at least one partition per core.

    Large inputs already arrive in many splits and pass through untouched; a small input read
    as one or two splits is redistributed round-robin so every core parses a share.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def parse_lines(lines: DataFrame, types: dict[str, str] = GREEN_CSV_TYPES, file_count: int | None = None) -> DataFrame:
    """Typed columns for every data line, plus ``source_month``, ``error`` and the raw ``line``.

    ``error`` is NULL for a good line, ``fields`` when its field count differs from its header's,
    else the first column in header order whose value does not parse; an error line has all
    value columns NULL. Repeated lines are kept. ``file_count``, when the caller knows it, bounds
    the header table without counting it.
    """
    names = list(types)
    data = spread(data_lines(lines)).join(headers(lines, file_count, names), "file_name", "inner")
    # Stage 1: split once; the header side already knows where each wanted column sits.
    split = data.select(
        "file_name", "line_no", "line", "_header",
        raw_fields(F.col("_text")).alias("_fields"),
        *[f"_p{i}" for i in range(len(names))],
    )
    # Stage 2: the raw text of each wanted column (NULL for a missing column or a null token).
    raw = split.select(
        "file_name", "line_no", "line", "_header", "_fields",
        *[f"_p{i}" for i in range(len(names))],
        *[null_token(clean_field(F.get(F.col("_fields"), F.col(f"_p{i}") - 1))).alias(f"_r{i}") for i in range(len(names))],
    )
    # Stage 3: typed values, each computed once.
    typed = raw.select(
        "file_name", "line_no", "line", "_header", "_fields",
        *[f"_p{i}" for i in range(len(names))],
        *[f"_r{i}" for i in range(len(names))],
        *[typed_value(F.col(f"_r{i}"), types[n])[0].cast(types[n]).alias(f"_v{i}") for i, n in enumerate(names)],
    )
    # A field is bad when it has text but no typed value; keep its header position.
    bad_positions = [F.when(F.col(f"_r{i}").isNotNull() & F.col(f"_v{i}").isNull(), F.col(f"_p{i}")) for i in range(len(names))]
    typed = typed.select(
        "file_name", "line_no", "line", "_header", "_fields",
        *[f"_v{i}" for i in range(len(names))],
        *[b.alias(f"_b{i}") for i, b in enumerate(bad_positions)],
    )
    # The first bad column in header order has the smallest header position among bad ones.
    first_bad = F.get(F.col("_header"), F.least(*[F.col(f"_b{i}") for i in range(len(names))]) - 1)
    error = F.when(F.size("_fields") != F.size("_header"), F.lit("fields")).otherwise(first_bad)
    with_error = typed.withColumn("error", error)
    good = F.col("error").isNull()
    record = F.struct(
        F.col("file_name"),
        F.col("line_no"),
        file_month("file_name").alias("source_month"),
        *[F.when(good, F.col(f"_v{i}")).alias(n) for i, n in enumerate(names)],
        F.col("error"),
        F.col("line"),
    )
    # Emit the record through a generator: later filters on ``error`` then stay above it instead
    # of being pushed down with every typed expression inlined into them.
    return with_error.select(F.inline(F.array(record)))


def parsed_columns(types: dict[str, str] = GREEN_CSV_TYPES) -> list[str]:
    """Output columns of :func:`parse_lines` without the raw line."""
    return ["file_name", "line_no", "source_month", *types, "error"]


# --------------------------------------------------------------------------- schema inference

def infer_schema(lines: DataFrame, timestamp_columns=GREEN_TIMESTAMPS) -> DataFrame:
    """Inferred type of every header column of every file, from its data lines.

    Only data lines with as many fields as the header take part. A column is ``bigint`` when all
    present values are whole numbers, else ``double`` when all are decimal numbers, else
    ``string``; with no present value it is ``double``. Named timestamp columns are always
    ``timestamp_ntz``. Values are aggregated per (file, position) with map-side combine, so each
    task sends one row per file column, not one per field.
    """
    head = headers(lines)
    data = spread(data_lines(lines)).join(head, "file_name", "inner")
    data = data.withColumn("_fields", raw_fields(F.col("_text"))).where(F.size("_fields") == F.size("_header"))
    cells = data.select("file_name", F.posexplode("_fields").alias("position", "_raw"))
    cells = cells.withColumn("_v", null_token(clean_field(F.col("_raw"))))
    stats = cells.groupBy("file_name", "position").agg(
        F.count("_v").alias("_present"),
        F.bool_and(F.coalesce(F.col("_v").rlike(INTEGER_TEXT), F.lit(True))).alias("_int"),
        F.bool_and(F.coalesce(F.col("_v").rlike(FLOAT_TEXT), F.lit(True))).alias("_dec"),
    )
    columns = head.select("file_name", F.posexplode("_header").alias("position", "column_name"))
    joined = columns.join(stats, ["file_name", "position"], "left")
    kind = infer_kind(F.coalesce(F.col("_present"), F.lit(0)), F.col("_int"), F.col("_dec"))
    inferred = F.when(F.col("column_name").isin(*timestamp_columns), F.lit("timestamp_ntz")).otherwise(kind)
    return joined.select("file_name", F.col("position").cast("int"), "column_name", inferred.alias("inferred_type"))


# --------------------------------------------------------------------------- row ordinals

def ordinal_within(df: DataFrame, group_col: str, order_col: str, out: str = "index") -> DataFrame:
    """0-based position of each row within its group, in ``order_col`` order (unique per group).

    A distributed numbering: rows are range-partitioned on (group, order) so even one huge group
    spreads over many tasks; each task counts its rows per group, a running sum over those small
    counts gives every (task, group) its starting offset, and each row adds its position within
    the task. The partitioned rows are checkpointed first so both passes see identical
    partitions.
    """
    ranged = df.repartitionByRange(group_col, order_col).sortWithinPartitions(group_col, order_col)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = sized_broadcast(offsets.select("_pid", group_col, "_offset", "_first"), MAX_BROADCAST_FILES)
    numbered = tagged.join(offsets, ["_pid", group_col], "inner")
    return numbered.withColumn(out, F.col("_offset") + F.col("_mid") - F.col("_first")).drop("_pid", "_mid", "_offset", "_first")


def number_rows(lines: DataFrame) -> DataFrame:
    """Ordinal of every data row within its file: 0, 1, 2, ... in line order, per file."""
    data = data_lines(lines).select("file_name", "line_no")
    return ordinal_within(data, "file_name", "line_no").select("file_name", "line_no", "index")
