"""Small helpers shared by the operators: ordered top-k, global ranks, correlations and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.session import written


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under ``order`` (a TakeOrderedAndProject plan).

    Callers pass a total order (measure, then key) so ties at the cut are
    broken by the key and at most ``k`` rows come back.
    """
    return df.orderBy(*order).limit(k)


def safe_pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r with population moments; null for n < 2 or zero spread.

    Spark's ``corr`` gives NaN (or raises under ANSI) when a deviation is zero;
    this form gives null instead.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    denom = F.stddev_pop(xx) * F.stddev_pop(yy)
    r = F.try_divide(F.covar_pop(xx, yy), denom)
    return F.when((F.count(xx) >= 2) & (denom > 0), r)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus a 1-based consecutive ``name`` column under a total ``order``.

    The rows are range-partitioned and sorted by Spark, and written once with
    their partition and their place in it.  Each partition's offset is the
    number of rows in the partitions before it, from a table of one row per
    partition.  Sizes and rows come from the same files, so they agree, and no
    task ever holds more than its own range of the sort, unlike an
    un-partitioned ranking window.
    """
    place_bits = 33  # monotonically_increasing_id counts the rows of a partition in its low bits
    placed = written(df.orderBy(*order).select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << place_bits) - 1)).alias("place")), "ranked")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.count("*").alias("rows"))
               .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    return placed.join(offsets, "part").select("row.*", (F.col("offset") + F.col("place") + 1).alias(name))


def row_counts(**tables: DataFrame) -> DataFrame:
    """(table_name, n_rows) for each keyword argument, counted as given."""
    parts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df``, in ``order_by`` order when given."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
