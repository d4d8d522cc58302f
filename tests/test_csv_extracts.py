"""CSV extracts round trip: write the raw tables as CSV, convert back, compare row by row."""

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from emporium.sources import raw as raw_io
from emporium.sources.catalog import TABLES
from emporium.sources.csv_extracts import NULL_MARKER, convert_csv_extracts
from emporium.sources.loads import LoadedTables


def write_csv_extract(df, path):
    """Writes rows in arrival order as three CSV files, quoting every field."""
    (
        df.repartitionByRange(3, raw_io.POS_COL)
        .sortWithinPartitions(raw_io.POS_COL)
        .drop(raw_io.FILE_COL, raw_io.ROW_COL, raw_io.POS_COL)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def positioned_rows(spark, folder, name):
    """Rows with their arrival position. In columns whose blanks the load turns
    into NULL, CSV cannot tell NULL from empty text, so both count as NULL."""
    df = raw_io.with_positions(raw_io.read_raw(spark, folder, name))
    cols = [c for c in df.columns if not c.startswith("_src_")]
    blank = set(TABLES[name].blank_to_null)
    return sorted(
        tuple(r)
        for r in df.select(
            raw_io.POS_COL, *[F.nullif(F.col(c), F.lit("")).alias(c) if c in blank else F.col(c) for c in cols]
        ).collect()
    )


@pytest.fixture(scope="module")
def converted(spark, data_root):
    src = f"{data_root}/odd"
    csv_folder = tempfile.mkdtemp(prefix="emporium-test-csv-")
    for name in TABLES:
        write_csv_extract(raw_io.with_positions(raw_io.read_raw(spark, src, name)), f"{csv_folder}/{name}.csv")
    out = tempfile.mkdtemp(prefix="emporium-test-converted-")
    convert_csv_extracts(spark, csv_folder, out)
    return src, out


@pytest.mark.parametrize("name", list(TABLES))
def test_round_trip_keeps_rows_and_order(spark, converted, name):
    src, out = converted
    assert positioned_rows(spark, out, name) == positioned_rows(spark, src, name)


def test_loads_agree_after_conversion(spark, converted):
    src, out = converted
    a, b = LoadedTables(spark, src), LoadedTables(spark, out)
    for name in TABLES:
        assert sorted(map(tuple, a[name].collect()), key=repr) == sorted(map(tuple, b[name].collect()), key=repr), name


@pytest.mark.parametrize("largest_block", [1 << 27, 40])
def test_conversion_keeps_order_without_a_shuffle(spark, tmp_path, monkeypatch, largest_block):
    # Made-up lines in three files, read all by one task or each in several blocks.
    folder = tmp_path / "csv" / "payments.csv"
    folder.mkdir(parents=True)
    orders = [f"o{i:02d}" for i in (5, 3, 9, 1, 7, 2, 8, 0, 6)]
    for i in range(3):
        lines = [f'"{o}",1,"boleto",1,10.00' for o in orders[3 * i : 3 * i + 3]]
        (folder / f"part-{i}.csv").write_text("\n".join(["order_id,payment_sequential,payment_type,payment_installments,payment_value", *lines, ""]))
    for key, value in {"maxPartitionBytes": largest_block, "openCostInBytes": 0, "minPartitionNum": 1}.items():
        spark.conf.set(f"spark.sql.files.{key}", value)
    plans = []
    plain = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda w, *a, **k: (plans.append(w._df._jdf.queryExecution().executedPlan().toString()), plain(w, *a, **k))[1]
    )
    try:
        convert_csv_extracts(spark, str(tmp_path / "csv"), str(tmp_path / "out"), names=["payments"])
    finally:
        for key in ("maxPartitionBytes", "openCostInBytes", "minPartitionNum"):
            spark.conf.unset(f"spark.sql.files.{key}")
    got = raw_io.with_positions(raw_io.read_raw(spark, str(tmp_path / "out"), "payments")).orderBy(raw_io.POS_COL).collect()
    assert [(r[raw_io.POS_COL], r.order_id) for r in got] == list(enumerate(orders))
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert raw_io.read_raw(spark, str(tmp_path / "out"), "payments", with_order=False).columns == TABLES["payments"].column_names


def test_unconvertible_values_become_null(spark, tmp_path):
    # Made-up lines: a bad number, a bad timestamp, an unquoted empty field and the NULL marker.
    (tmp_path / "x").mkdir()
    (tmp_path / "x" / "payments.csv").write_text(
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
        'o1,1,credit_card,three,10.00\n'
        'o2,,boleto,1,\\N\n'
        'o3,1,"",1,7.5\n'
    )
    out = str(tmp_path / "out")
    convert_csv_extracts(spark, str(tmp_path / "x"), out, names=["payments"])
    got = [tuple(r) for r in spark.read.parquet(f"{out}/payments.parquet").orderBy("order_id").collect()]
    assert got[0][3] is None and got[1][1] is None and got[1][4] is None
    assert got[2][2] == "" and str(got[2][4]) == "7.50"
