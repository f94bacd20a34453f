"""Control figures of a table, to compare what was loaded with what was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

DIGEST_BYTES = 64  # texts of more bytes are told apart by their SHA-256


def _measure(value: Column, kind: DataType) -> Column:
    if isinstance(kind, TimestampType):
        return F.unix_micros(value) / 1e6
    return value.cast("double") if isinstance(kind, NumericType) else F.octet_length(value).cast("double")


def _identity(value: Column, kind: DataType) -> Column:
    """Text that equal values share: adding 0 makes minus zero zero."""
    text = (value + F.lit(0) if isinstance(kind, NumericType) else value).cast("string")
    return F.when(F.octet_length(text) > DIGEST_BYTES, F.sha2(text.cast("binary"), 256)).otherwise(text)


def column_figures(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_values, n_distinct, control_total) for each column of ``table``.

    ``control_total`` adds up the bytes of texts, the values of numbers and the
    Unix seconds of instants; it is 0 where there are none.  All columns are
    counted in one pass: equal values are added up where they are read, and
    only their digests are shuffled.
    """
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _identity(F.col(f.name), f.dataType).alias("value"),
                               _measure(F.col(f.name), f.dataType).alias("measure")) for f in table.schema])
    values = (table.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value")
              .agg(F.count("*").alias("n"), F.sum("cell.measure").alias("total")))
    figures = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_values"),
        F.count("value").alias("n_distinct"), F.sum("total").alias("control_total"))
    names = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, table.columns))).alias("column_name"))
    return names.join(figures, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_values", "n_distinct")],
        F.coalesce("control_total", F.lit(0.0)).alias("control_total"))
