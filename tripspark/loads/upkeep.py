"""Keeping a stored history in order: fewer files, corrected trips, and months published anew.

All three rewrite whole months and leave the files of all others alone. New rows are stored in the
shared folder before old ones are replaced, so a job that fails half-way loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.functions.trips import cents_sum, file_month
from tripspark.loads.history import PARTITION, YELLOW_HISTORY, conform, read_history, replace_months
from tripspark.session import materialize, scratch_path
from tripspark.sources.paths import remove_own_path

# --------------------------------------------------------------------------- compaction


def month_files(table: DataFrame) -> DataFrame:
    """``(source_month, path, n)``: the rows in each file of a history table that has any."""
    return table.groupBy(PARTITION, F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("n"))


def _contents(columns: list[str]) -> list[Column]:
    """The number of rows and a checksum of them in any order."""
    return [F.count("*").alias("n"), F.sum(F.xxhash64(*sorted(columns)).cast("decimal(38,0)")).alias("checksum")]


def compact_history(spark: SparkSession, path: str, max_rows: int, schema: StructType = YELLOW_HISTORY) -> DataFrame:
    """Rewrites months of many small or too large files; ``(source_month, files_before, files_after, rows, revenue)``.

    Afterwards no file has more than ``max_rows`` rows, and a month at most one file more than it needs.
    Months that already meet both limits are not touched. The new rows are compared with the old ones
    before these go.
    """
    work = scratch_path(spark, "compaction")
    table = read_history(spark, path, schema)
    files = materialize(month_files(table), f"{work}/files")
    before = files.groupBy(PARTITION).agg(F.count("*").alias("files_before"), F.sum("n").alias("n"), F.max("n").alias("largest"))
    wrong = before.where((F.col("largest") > max_rows) | (F.col("files_before") > F.ceil(F.col("n") / max_rows) + 1))
    months = [r[0] for r in wrong.select(PARTITION).collect()]
    if months:
        old = table.where(F.col(PARTITION).isin(months))
        ahead = F.sum("n").over(Window.partitionBy(PARTITION).orderBy("path")) - F.col("n")
        places = files.select("path", ahead.alias("_ahead"))
        numbered = old.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("_row"))
        # The old rows are summed up while they are copied, because opening many small files again takes long.
        seen, contents = Observation("old_rows"), _contents(schema.fieldNames())
        numbered = numbered.observe(seen, *contents).join(places, "path")
        # Every new file but a month's last one is full.
        packed = numbered.withColumn("_file", F.floor((F.col("_ahead") + F.col("_row")) / max_rows)).drop("path", "_ahead", "_row")
        packed = materialize(packed, f"{work}/rows")
        copied = packed.agg(*contents).first().asDict()
        # A stage that ran twice may have been summed up twice; only then are the old files read again.
        if copied != seen.get and copied != old.agg(*contents).first().asDict():
            raise RuntimeError(f"the rows read back differ from those of {path}; the table is unchanged")
        new = packed.repartition(PARTITION, "_file").select(*schema.fieldNames())
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows).partitionBy(PARTITION).parquet(path)
        remove_own_path(spark, f"{work}/rows")
    table = read_history(spark, path, schema)
    after = month_files(table).groupBy(PARTITION).agg(F.count("*").alias("files_after"))
    totals = table.groupBy(PARTITION).agg(F.count("*").alias("rows"), cents_sum("total_amount").alias("revenue"))
    joined = before.join(after, PARTITION).join(totals, PARTITION)
    return joined.select(PARTITION, "files_before", "files_after", "rows", "revenue")


# --------------------------------------------------------------------------- corrections of single trips

TRIP = ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def apply_corrections(spark: SparkSession, path: str, corrections: DataFrame, schema: StructType = YELLOW_HISTORY) -> list[str]:
    """Replaces, adds and removes single trips of a history table; returns the months it rewrote.

    Of all corrections of a trip (see ``TRIP``) the one sent last holds, then the one with the greater
    number. ``correct`` puts one row in the place of all rows of the trip, or adds it; ``void`` removes them.
    Other actions are ignored. Applying the same corrections again changes no row.
    """
    known = corrections.where(F.col("action").isin("correct", "void")).withColumn(PARTITION, file_month("source_file"))
    last = known.groupBy(*TRIP).agg(F.max_by(F.struct(*(c for c in known.columns if c not in TRIP)), F.struct("sent_at", "correction_id")).alias("last"))
    last = materialize(last.select(*TRIP, "last.*"), scratch_path(spark, "corrections"))
    months = sorted(r[0] for r in last.select(PARTITION).distinct().collect())
    if not months:
        return []
    old = read_history(spark, path, schema).where(F.col(PARTITION).isin(months))
    kept = old.join(last.select(*TRIP), TRIP, "left_anti")
    added = conform(last.where("action = 'correct'").drop("action", "sent_at", "correction_id"), schema)
    rows = materialize(kept.select(*schema.fieldNames()).unionByName(added), scratch_path(spark, "corrected-months"))
    replace_months(rows, path, months, {r[0] for r in rows.select(PARTITION).distinct().collect()}, schema)
    return months


# --------------------------------------------------------------------------- months published anew


def newest(log: DataFrame, time: str) -> DataFrame:
    """``(file_name, fleet, at, checksum)``: each file's last entry, ties going to the greater checksum."""
    last = log.groupBy("file_name").agg(F.max(F.struct(F.col(time).alias("at"), "checksum", "fleet")).alias("last"))
    return last.select("file_name", "last.fleet", "last.at", "last.checksum")


def corrected_months(arrivals: DataFrame, loads: DataFrame) -> DataFrame:
    """``(fleet, source_month)`` with a file that was published with new content after it was last loaded."""
    loaded = newest(loads, "loaded_at").select("file_name", F.col("at").alias("loaded_at"), F.col("checksum").alias("loaded"))
    both = newest(arrivals, "arrived_at").join(loaded, "file_name")
    return both.where("checksum != loaded and at > loaded_at").select("fleet", file_month("file_name").alias(PARTITION)).distinct()


def reload_corrected(spark: SparkSession, arrivals: DataFrame, ledger: str, fleets: dict[str, tuple[DataFrame, str, StructType]]) -> list[tuple[str, str]]:
    """Reloads the months that were corrected since they were loaded; returns them as ``(fleet, month)``.

    ``ledger`` is the table of loads (file_name, fleet, loaded_at, checksum). ``fleets`` gives each fleet's
    published rows, with ``source_file``, and its history table and schema. All files of such a month
    replace it, and their checksums are added to the ledger, so that a second run finds nothing to do.
    """
    months = [(r.fleet, r[PARTITION]) for r in corrected_months(arrivals, spark.read.parquet(ledger)).collect()]
    for fleet, (published, path, schema) in fleets.items():
        own = sorted(month for of, month in months if of == fleet)
        if own:
            rows = conform(published.withColumn(PARTITION, file_month("source_file")).where(F.col(PARTITION).isin(own)), schema)
            replace_months(rows, path, own, {r[0] for r in rows.select(PARTITION).distinct().collect()}, schema)
    if months:
        of_months = F.concat_ws(" ", "fleet", file_month("file_name")).isin([" ".join(m) for m in months])
        now = newest(arrivals, "arrived_at").where(of_months).select("file_name", "fleet", F.greatest(F.localtimestamp(), "at").alias("loaded_at"), "checksum")
        now.write.mode("append").parquet(ledger)
    return sorted(months)
