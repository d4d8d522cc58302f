"""Raw CSV extracts converted once to Parquet, keeping their arrival order.

Marketplace extracts arrive as comma-separated text with one header line,
fields quoted with ``"`` and quotes inside a field doubled. A backslash is an
ordinary character. Review messages hold line breaks inside quoted fields, so
that file is read in multi-line mode (such a file is not split across tasks,
every other file is; ask for a large review extract as many files). ``\\N`` marks NULL, as in bulk-load files.

The loads read Parquet: column pruning and filter pushdown only pay off on a
columnar copy. The copy stores each row's place in the CSV files beside the row
(see ``emporium.sources.raw``), so the loads' "first arrival wins" rule still holds
although rows are written where they are read, neither sorted nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import run_concurrently
from emporium.sources import raw as raw_io
from emporium.sources.catalog import REVIEWS, TABLES, TableSpec

NULL_MARKER = "\\N"


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def read_csv_extract(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """One CSV extract as a DataFrame of the table's raw types, with arrival-order columns.

    Fields are read as text and converted with ``try_cast``: a value that does
    not convert becomes NULL instead of failing the read, and the load's
    required-column check then rejects the row if the column is required.
    Only ``\\N`` is NULL in a text column; an empty field, quoted or not, is
    empty text.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    df = (
        spark.read.schema(text)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", spec.name == REVIEWS.name)
        .csv(path)
    )
    typed = []
    for field in spec.raw_schema().fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isNull(), "").when(c != NULL_MARKER, c)
        else:
            c = c.try_cast(field.dataType)
        typed.append(c.alias(field.name))
    # A large file is read in blocks, each by one task. A path holds no plain blank, so longer names still sort later.
    block = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    return df.select(
        *typed,
        F.concat_ws(" ", "_metadata.file_path", block).alias(raw_io.FILE_COL),
        F.monotonically_increasing_id().alias(raw_io.ROW_COL),
    )


def convert_csv_extracts(spark: SparkSession, csv_folder: str, parquet_folder: str, names=None) -> dict[str, str]:
    """Writes ``<name>.parquet`` under ``parquet_folder`` for each ``<name>.csv`` extract.

    Rows keep their arrival order (files in name order, then position).
    Returns the written path per table.
    """
    written = {name: f"{parquet_folder.rstrip('/')}/{name}.parquet" for name in names or TABLES}

    def convert(name: str) -> None:
        df = read_csv_extract(spark, csv_path(csv_folder, name), TABLES[name])
        df.write.mode("overwrite").option("compression", raw_io.COMPRESSION).parquet(written[name])

    run_concurrently([lambda n=n: convert(n) for n in written])
    return written
