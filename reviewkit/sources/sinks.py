"""Sinks: the appended report, the single-file ranking and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["section", "label", "item", "value"]


def append_report(report: DataFrame, path: str) -> None:
    """Append long-form report rows (section, label, item, value) to a CSV folder.

    Rows from earlier runs stay; every run adds its own part files.
    """
    (report.select(*REPORT_COLUMNS)
     .write.mode("append").option("header", True).csv(path))


def read_report(spark, path: str) -> DataFrame:
    """Read back a report folder written by ``append_report``."""
    return spark.read.csv(path, header=True,
                          schema="section string, label string, item string, value double")


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write a ranking (business_id, score, rank) as one text file in rank order.

    Each line reads ``('<business_id>', <score>)``.  The lines are formatted
    in parallel; only the final ordered write goes through one task, which a
    single output file requires.  Fails without writing if ``path`` exists.
    """
    line = F.format_string("('%s', %d)", F.col("business_id"), F.col("score"))
    (ranking.select("rank", line.alias("value"))
     .repartition(1)
     .sortWithinPartitions("rank")
     .select("value")
     .write.mode("errorifexists").text(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)
