"""Stored tables of which a job replaces some partitions at a time.

A store is a folder of tables.  A commit writes new partitions beside the old
ones and then appends one small file to the log, which names the folder that
holds each partition from now on.  Readers see all of a commit or nothing of it,
also when it replaces partitions of several tables, and a job that stops before
the log is written has changed nothing.  Partitions that a commit doesn't name
stay as they are.  One job at a time may write to a store.

Replaced partitions stay on disk for readers that have begun; nothing here deletes
files.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "version bigint, table string, part string, folder string"


class Snapshot:
    """What the tables of a store held when its log was read."""

    def __init__(self, spark: SparkSession, path: str, log: list[Row]) -> None:
        self.spark, self.path, self._log = spark, path, log

    def parts(self, table: str) -> dict[str, str]:
        """Partitions of ``table``, and their folders."""
        return {r["part"]: r["folder"] for r in self._log if r["table"] == table and r["folder"] is not None}

    def read(self, table: str, schema: StructType | str, parts: list[str] | None = None) -> DataFrame:
        """The rows of ``table``, or of those of ``parts`` that it has."""
        known = self.parts(table)
        paths = [f"{known[part]}/part={part}" for part in sorted(known) if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{p}" for p in paths])


class SnapshotStore:
    """The tables under ``path``; a partition is named by a text without slashes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _log(self) -> DataFrame:
        """Every partition that was ever committed; empty for a new store."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def now(self) -> Snapshot:
        """All tables as they are now; one row of the log for each partition, so few."""
        latest = self._log().groupBy("table", "part").agg(F.max_by("folder", "version").alias("folder"))
        return Snapshot(self.spark, self.path, latest.collect())

    def parts(self, table: str) -> dict[str, str]:
        """Partitions that ``table`` has now, and their folders."""
        return self.now().parts(table)

    def commit(self, **tables: tuple[DataFrame, list[str]]) -> None:
        """Replace partitions of one or more tables at once.

        Each table comes with the names of the partitions to replace, and their
        new rows, whose column ``part`` names the partition.  Each task writes a file
        for every partition that it has rows of, so rows come repartitioned by
        ``part``.  A partition left without rows is gone.
        """
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        entries = []
        for table, (rows, parts) in tables.items():
            folder = f"{table}/{version}-{uuid.uuid4().hex}"
            rows.write.partitionBy("part").parquet(f"{self.path}/{folder}")
            # Each partition with rows has a folder of its own, so no row is read to find them.
            files = self.spark.read.schema("part string").parquet(f"{self.path}/{folder}").inputFiles()
            written = {unquote(file).split("/")[-2].removeprefix("part=") for file in files}
            entries += [(version, table, part, folder if part in written else None) for part in parts]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
