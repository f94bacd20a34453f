"""Scans of delimited text exports: lines, typed tab- and comma-separated
tables, and the two word lists.

These read the original export formats (a header line, tab or comma
separators, double quotes around values that need them) with Spark's own
readers.  The header is learned from the file, so its names may be any, and
every copy of it is dropped.  Fields are bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewkit.operators.common import global_rank
from reviewkit.sources.tables import (
    BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_LANDING_SCHEMA, STOPWORD_TRIM, decode_reviews, load_businesses,
    load_friendships,
)

REVIEW_EXPORT_COLUMNS = REVIEW_LANDING_SCHEMA.names[:5]  # exports lack the time of delivery


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value): every line of a text file or folder, header included."""
    return spark.read.text(path)


def drop_header(lines: DataFrame, header: str) -> DataFrame:
    """Drop every line equal to ``header``, wherever it occurs."""
    return lines.where(F.col("value") != F.lit(header))


def split_fields(lines: DataFrame, columns: list[str], sep: str | None = "\t") -> DataFrame:
    """Named columns from positional fields of each line.

    ``sep`` is a regular expression; ``None`` splits on runs of white space.
    A missing field gives null rather than an error.
    """
    parts = (F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0) if sep is None
             else F.split(F.col("value"), sep, -1))
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(columns)])


def read_export(spark: SparkSession, path: str, columns: list[str], sep: str = "\t", multi_line: bool = True) -> DataFrame:
    """The rows of a delimited file or folder of files, as text under ``columns``.

    The first row of the first file, by name, is the header; every row equal to
    it is dropped, wherever it stands.  A quoted value may hold separators,
    quotes (doubled) and line breaks.  An unquoted empty value is null, a missing
    field too, and fields beyond ``columns`` are ignored.

    A file that may hold line breaks within values is read by one task, so large
    exports should come as many files.  ``multi_line=False`` lets Spark split
    files whose values hold none.
    """
    reader = (spark.read.schema(StructType([StructField(name, StringType()) for name in columns]))
              .options(sep=sep, quote='"', escape='"', lineSep="\n", multiLine=multi_line, enforceSchema=True))
    rows = reader.csv(path)
    files = sorted(rows.inputFiles())
    header = reader.csv(files[0]).first() if files else None
    if header is None:
        return rows
    same = F.lit(True)
    for name in columns:
        same = same & F.col(name).eqNullSafe(F.lit(header[name]))
    return rows.where(~same)


def scan_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Typed businesses from a tab-separated export; numbers that can't be read are null."""
    rows = read_export(spark, path, BUSINESS_SCHEMA.names)
    return load_businesses(rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in BUSINESS_SCHEMA]))


def scan_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews, without ``ingested_at``, from a tab-separated export: decoded texts and instants."""
    return decode_reviews(read_export(spark, path, REVIEW_EXPORT_COLUMNS))


def scan_friendships(spark: SparkSession, path: str) -> DataFrame:
    """Typed edges (src, dst) from a comma-separated export."""
    return load_friendships(read_export(spark, path, FRIENDSHIP_SCHEMA.names, ","))


def scan_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """(word): one stop word per line, trimmed, distinct, empties dropped."""
    trimmed = F.btrim(F.col("value"), F.lit(STOPWORD_TRIM))
    return spark.read.text(path).select(trimmed.alias("word")).where(F.length("word") > 0).distinct()


def scan_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, word, score) from ``word<TAB>score`` lines, no header.

    ``line_no`` is the 1-based line number, taken from the position of
    the line in a single ordered file; pass the result to
    ``reviewkit.sources.tables.load_lexicon`` for one score per word.
    """
    lines = spark.read.text(path).withColumn("_n", F.monotonically_increasing_id())
    ranked = global_rank(lines, [F.asc("_n")], "line_no")
    parts = F.split(F.col("value"), "\t", -1)
    return ranked.select(F.col("line_no").cast("bigint"), F.get(parts, 0).alias("word"),
                         F.get(parts, 1).try_cast("int").alias("score")).where(F.col("word") != "")
