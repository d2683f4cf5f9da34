"""Watch the publication log and emit every new version of a file once.

A version is a distinct (file name, checksum). The log streams in arrival order; a stateful
operator keyed by file name remembers the checksums seen so far and the earliest arrival, so a
repeated notice adds nothing and a new checksum that arrived after another is a correction. State per file is the
handful of checksums it ever had, and output goes to an exactly-once append-only table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripspark.streaming.sinks import FILE_MEMORY, run_available

LOG_SCHEMA = "file_name string, fleet string, arrived_at timestamp_ntz, size_bytes bigint, checksum string"
VERSION_SCHEMA = "file_name string, checksum string, fleet string, first_seen timestamp_ntz, is_correction boolean"
STATE_SCHEMA = "checksums string, earliest string"


def _new_versions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen, earliest = (state.get[0].split(","), pd.Timestamp(state.get[1])) if state.exists else ([], None)
    rows = pd.concat(list(batches)).sort_values(["arrived_at", "checksum"])
    out = []
    for r in rows.itertuples(index=False):
        if r.checksum in seen:
            continue
        out.append((r.file_name, r.checksum, r.fleet, r.arrived_at, earliest is not None and earliest < r.arrived_at))
        seen.append(r.checksum)
        earliest = r.arrived_at if earliest is None else min(earliest, r.arrived_at)
    state.update((",".join(seen), str(earliest)))
    if out:
        yield pd.DataFrame(out, columns=["file_name", "checksum", "fleet", "first_seen", "is_correction"])


def new_file_versions(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 64) -> DataFrame:
    """Run the version watcher over the notices published so far; return all versions emitted."""
    notices = spark.readStream.schema(LOG_SCHEMA).options(**FILE_MEMORY).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    versions = notices.groupBy("file_name").applyInPandasWithState(
        _new_versions, VERSION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    run_available(versions.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)
