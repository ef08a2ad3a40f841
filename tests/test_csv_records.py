"""CSV exports whose fields hold line breaks, and copies of them."""

import random
import shutil

import pytest

from tabprep.sources import csv_records, files
from tabprep.sources.versions import publish

COLUMNS = "id string, text string, `a.b` string, gone string"


def made_up_rows(seed, n):
    """Random texts of quotes, commas and line breaks, made up for these tests."""
    rng = random.Random(seed)
    pieces = ["a", "é", '"', '""', ",", "\n", "\r\n", "\r", " ", "\\", "\\N", "", "\n\n", "x" * 50]

    def text():
        return rng.choice([None, "".join(rng.choices(pieces, k=rng.randint(0, 6)))])

    return [(str(i), text(), text(), None) for i in range(n)]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def tiny_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("broadcast", [True, False])
def test_many_splits_read_what_one_task_reads(spark, scratch, tiny_splits, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(csv_records, "BROADCAST_SPLITS", 0)
    df = spark.createDataFrame(made_up_rows(1, 150), COLUMNS).repartition(2)
    files.write_csv(df, f"{scratch}/t.csv")
    got = files.read_csv_as_text(spark, f"{scratch}/t.csv", files.NULL_MARKER)
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", files.NULL_MARKER)
    assert got.columns == df.columns
    assert rows_of(got) == rows_of(reader.csv(f"{scratch}/t.csv"))
    lines = csv_records.csv_lines(spark, f"{scratch}/t.csv")
    assert lines.rdd.getNumPartitions() > 20
    assert csv_records.split_starts(lines).where("inside").count() > 5


def test_field_longer_than_several_splits(spark, scratch, tiny_splits):
    long_text = "\n".join(f"line {i}, with a comma" for i in range(100))
    rows = [("1", "a", None, "z"), ("2", long_text, None, None), ("3", "b\n", "", "y")]
    files.write_csv(spark.createDataFrame(rows, COLUMNS).coalesce(1), f"{scratch}/t.csv")
    assert rows_of(files.read_csv_as_text(spark, f"{scratch}/t.csv", files.NULL_MARKER)) == rows


def test_windows_line_ends_headers_and_blank_lines(spark, scratch, tiny_splits):
    with open(f"{scratch}/w.csv", "wb") as f:
        f.write(b'id,"two\r\nlines"\r\n1,"a\r\nb"\r\n\r\n2,' + b"c" * 200 + b'\r\n3,"d ""e"""')
    got = files.read_csv_as_text(spark, f"{scratch}/w.csv")
    assert got.columns == ["id", "two\nlines"]
    assert rows_of(got) == [("1", "a\r\nb"), ("2", "c" * 200), ("3", 'd "e"')]


def test_header_alone_and_plain_files(spark, scratch):
    files.write_csv(spark.createDataFrame([], COLUMNS).coalesce(1), f"{scratch}/none.csv")
    files.write_csv(spark.createDataFrame([("1", "a,b", "", None)], COLUMNS), f"{scratch}/plain.csv")
    assert files.read_csv_as_text(spark, f"{scratch}/none.csv").count() == 0
    assert rows_of(files.read_csv_as_text(spark, f"{scratch}/plain.csv", files.NULL_MARKER)) == [("1", "a,b", "", None)]


@pytest.mark.parametrize("read", [files.parquet_read_through, files.json_read_through])
def test_copies_keep_line_breaks_and_outlive_the_csv(spark, scratch, read):
    rows = made_up_rows(2, 60)
    files.write_csv(spark.createDataFrame(rows, COLUMNS), f"{scratch}/t.csv")
    whole = rows_of(files.read_csv_as_text(spark, f"{scratch}/t.csv", files.NULL_MARKER))
    first = read(spark, f"{scratch}/t.csv", f"{scratch}/copy", files.NULL_MARKER)
    assert first.columns == ["id", "text", "a.b", "gone"] and rows_of(first) == whole
    shutil.rmtree(f"{scratch}/t.csv")
    assert rows_of(read(spark, f"{scratch}/t.csv", f"{scratch}/copy", files.NULL_MARKER)) == whole


def test_json_copies_made_elsewhere(spark, scratch):
    df = spark.createDataFrame([("2", "x\ny", None)], "b string, a string, c string")
    df.write.json(f"{scratch}/copy")
    files.write_csv(df, f"{scratch}/t.csv")
    assert files.json_read_through(spark, f"{scratch}/t.csv", f"{scratch}/copy").collect() == df.collect()
    assert [r.asDict() for r in files.json_read_through(spark, f"{scratch}/gone.csv", f"{scratch}/copy").collect()] == [{"a": "x\ny", "b": "2"}]


def test_stopped_conversion_is_done_again(spark, scratch):
    files.write_csv(spark.createDataFrame([("1", "a")], "id string, text string"), f"{scratch}/t.csv")

    def stops(path):
        spark.range(3).write.json(path)
        raise RuntimeError("stopped for this test")

    with pytest.raises(RuntimeError):
        publish(spark, stops, f"{scratch}/copy")
    assert rows_of(files.json_read_through(spark, f"{scratch}/t.csv", f"{scratch}/copy")) == [("1", "a")]
