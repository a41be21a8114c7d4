"""Appending rows to a relational database table from the executors.

Each partition writes through its own connection and commits once, so the
write is parallel and a failed task rolls back its partition. A retried task
writes its partition again: appends are at least once, and a table without a
key may then hold a partition twice. Load into a staging table and swap, or
key the table, when exactly-once matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolith.schemas import FACT_COLUMNS
from aerolith.sources.jdbc import DatabaseSettings, settings_from_env


def append_facts(
    df: DataFrame,
    table: str = "on_time_performance",
    settings: DatabaseSettings | None = None,
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Append fact rows in parallel; any write error fails the job."""
    s = settings or settings_from_env()
    (
        df.select(*FACT_COLUMNS)
        .write.mode("append")
        .option("numPartitions", partitions)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(s.url, table, properties=s.properties())
    )
