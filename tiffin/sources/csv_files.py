"""CSV files in and out: UTF-8, a heading line, NULL as an empty field.

Quoted fields may hold line breaks, and a file with such fields is read by one
task. Other files are split, so that a large one is read by many.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import RAW_SCHEMAS, RAW_TABLES, is_unreadable, standardize_columns

# Settings that keep every character: quotes are doubled, outer white space stays, lines end in \n alone.
CSV_FORMAT = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": True,
    "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

# Texts that stand for a missing value.
NULL_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _splittable(spark: SparkSession, path: str) -> bool:
    """Whether every line of the files is a row of its own.

    A line with an odd number of quotes opens or closes a field over several
    lines. Blank lines count as rows only where files are read whole.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where((F.regexp_count("value", F.lit('"')) % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]*$")).isEmpty()


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text under standard names, with ``_pos`` (file, block, row) for keep-first rules.

    A field is NULL if it is one of ``NULL_TEXTS``, quoted or not; other text stays as it is.
    """
    stored = spark.read.options(**{**CSV_FORMAT, "multiLine": not _splittable(spark, path)}).csv(path)
    named = standardize_columns(stored)
    # A block is read by one task from top to bottom, so the increasing id follows its lines.
    pos = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row"))
    return named.withColumn("_pos", pos).select(
        *[F.when(~F.col(c).isin(*NULL_TEXTS), F.col(c)).alias(c) for c in named.columns], "_pos")


def column_counts(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Per column of text values: rows, NULLs, exact number of different values, and characters.

    Rows are reduced to one per column and value before the shuffle, so a
    frequent value costs no more than a rare one. Characters are counted for
    ``text_columns`` only.
    """
    names = [c for c in df.columns if c != "_pos"]
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("_v")).select("_v.*")
    each = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    characters = F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0))
    return each.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        characters.alias("_characters"),
    ).withColumn("characters", F.when(F.col("column_name").isin(*text_columns), F.col("_characters"))).drop("_characters")


def import_csv_tables(spark: SparkSession, folder: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Load ``folder/<name>`` per table and count what arrived in every column.

    The counts are (table_name, column_name, row_count, null_count,
    distinct_count, characters). A missing or unreadable table has its declared
    columns with NULL counts, and the others still load. Any other failure is
    raised. A file with headings only has counts of 0.
    """
    rows = []
    for name in names:
        declared = dict(field.split(" ", 1) for field in RAW_SCHEMAS[name].split(", "))
        text = [c for c, kind in declared.items() if kind == "string"]
        try:
            df = read_csv(spark, f"{folder.rstrip('/')}/{name}")
            found = {r.column_name: r for r in column_counts(df, text).collect()}
            rows += [(name, c, *found[c][1:]) if c in found else (name, c, 0, 0, 0, 0 if c in text else None)
                     for c in df.columns if c != "_pos"]
        except (PySparkException, Py4JJavaError) as error:
            if not is_unreadable(spark, error):
                raise
            rows += [(name, c, None, None, None, None) for c in declared]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint, characters bigint")
