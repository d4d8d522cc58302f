"""Raw extracts as Spark reads them, with their arrival order kept.

Arrival ("table") order is files in name order, then row position inside a
file. Parquet exposes both as hidden metadata columns, so the order costs no
extra pass and survives any split of the files into tasks. A copy made from other
files stores the rows' places in those as columns of the same names instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_COL = "_src_file"
ROW_COL = "_src_row"
POS_COL = "_src_pos"

#: For stored tables: ids are hexadecimal text, which Spark's default (snappy) hardly shortens.
COMPRESSION = "zstd"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str, with_order: bool = True) -> DataFrame:
    """Reads raw table ``name`` from ``folder``; adds the arrival-order columns."""
    df = spark.read.parquet(table_path(folder, name))
    return with_order_columns(df) if with_order else df.drop(FILE_COL, ROW_COL)


def with_order_columns(df: DataFrame) -> DataFrame:
    """Adds the arrival-order columns to rows read from Parquet files, unless they are stored there."""
    if FILE_COL in df.columns:
        return df
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def arrival_order() -> Column:
    """A sortable value giving a row's place in arrival order."""
    return F.struct(F.col(FILE_COL), F.col(ROW_COL))


def file_offsets(df: DataFrame) -> DataFrame:
    """Per source file, what to add to a row's number to get its arrival position (files in name order).

    That is the number of rows in the files before it, less the number of its first row, which
    need not be 0. One row per file, so it is small however long the files are.
    """
    per_file = df.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("_n"), F.min(ROW_COL).alias("_first"))
    before = Window.orderBy(FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(
        FILE_COL, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset")
    )


def attach_positions(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Adds ``_src_pos``, the zero-based arrival position, from ``file_offsets``.

    The offsets go to every task: a shuffle by file would move all rows, and those of a file into one task.
    """
    return (
        df.join(F.broadcast(offsets), FILE_COL)
        .withColumn(POS_COL, F.col("_offset") + F.col(ROW_COL))
        .drop("_offset")
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Adds ``_src_pos`` to a raw table, counting its own rows."""
    return attach_positions(df, file_offsets(df))
