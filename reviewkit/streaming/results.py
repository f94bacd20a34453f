"""Result tables written by streaming jobs, safe under restarts.

A keyed result table is an append-only log of micro-batch updates: every
micro-batch appends the rows whose values changed, tagged with its batch
id.  The current table is, per key, the row of the highest batch id.

Structured Streaming may run a micro-batch again after a failure, with
the same id and the same rows; appending it twice only adds identical
copies, which the read collapses.  Nothing is ever overwritten or deleted,
so a stop at any point neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch_id"


def log_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/log"


def append_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append one micro-batch of updated rows to the result log."""
    (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("append").parquet(log_path(out_dir)))


def read_keyed(spark: SparkSession, out_dir: str, keys: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """The current keyed table: per key, the values of the latest batch."""
    log = spark.read.parquet(log_path(out_dir))
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return (log.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def compact_keyed(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                  new_out_dir: str) -> None:
    """Write the current keyed table into a new result folder as one batch.

    The new folder holds one row per key; streams restarted against it
    continue to append later batches, whose higher ids win on read.
    """
    current = read_keyed(spark, out_dir, keys, values)
    last = spark.read.parquet(log_path(out_dir)).agg(F.max(BATCH_COLUMN)).first()[0]
    append_batch(current, int(last or 0), new_out_dir)
