"""Rare values at the edges of files, numbers and week selections; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callsift.functions import csvtext, encoding, typing
from callsift.operators.filters import filter_week_range_in_year
from callsift.operators.reports import site_daily_call_volume
from callsift.streaming.staged import read_stream, run_to_end


@pytest.mark.parametrize("order", ["le", "be"])
def test_unpaired_surrogates_do_not_stop_decoding(spark, order):
    mark = {"le": b"\xff\xfe", "be": b"\xfe\xff"}[order]
    enc = lambda s: s.encode(f"utf-16-{order}", "surrogatepass")
    texts = ["a\ud83db", "a\udc00b", "ok \U0001f600 é", "cut \ud83d", "\ud83d\ud83d\ude00", "x" * 50_000 + "\udc00"]
    df = spark.createDataFrame([(i, bytearray(mark + enc(t))) for i, t in enumerate(texts)], "i int, content binary")
    rows = df.select("i", encoding.utf16_text(F.col("content")).alias("a"), encoding.utf16_text(F.col("content"), True).alias("b")).orderBy("i").collect()
    shown = ["a\ufffdb", "a\ufffdb", "ok \U0001f600 é", "cut \ufffd", "\ufffd\U0001f600", "x" * 50_000 + "\ufffd"]
    assert [r["a"] for r in rows] == shown
    assert [r["b"] for r in rows] == [s.replace("\ufffd", "") for s in shown]


def test_last_record_may_end_in_a_backslash(spark):
    df = spark.createDataFrame([("a,b\nc,d\\",)], "t string").select(F.explode(csvtext.records("t", True)).alias("r"))
    got = [r["f"] for r in df.where("r != ''").select(csvtext.fields("r", True).alias("f")).collect()]
    assert got == [["a", "b"], ["c", "d\\"]]


def test_fractions_beyond_the_decimal_scale_are_no_integers(spark):
    df = spark.createDataFrame([("12.0000000000000000001",), ("12.0",), ("1.5e1",), ("12.",)], "t string")
    assert [r[0] for r in df.select(typing.to_int64("t")).collect()] == [None, 12, 15, 12]


def test_stream_of_one_file_leaves_its_neighbours(spark, tmp_path):
    for name, n in (("lines", 3), ("lines_old", 5)):
        spark.range(n).toPandas().to_parquet(f"{tmp_path}/{name}.parquet")
    source = read_stream(spark, f"{tmp_path}/lines.parquet", "id bigint")
    run_to_end(source.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).start(f"{tmp_path}/o"))
    assert spark.read.parquet(f"{tmp_path}/o").count() == 3


def test_calls_count_once_when_a_name_landed_at_two_sites(spark):
    day = dt.date(2024, 3, 4)
    facts = spark.createDataFrame([("x.csv", day), ("x.csv", day), ("y.csv", day)], "source_file string, date_appel date")
    files = [(1, "landing/cc2", "x.csv", dt.datetime(2024, 3, 6)), (2, "landing/cc1", "x.csv", dt.datetime(2024, 3, 5)), (3, "landing/cc3", "x.csv", None)]
    files = spark.createDataFrame(files, "file_id bigint, folder string, file_name string, landed_at timestamp")
    assert sorted(map(tuple, site_daily_call_volume(facts, files).collect()), key=str) == [("cc1", day, 2), (None, day, 1)]


def test_dropping_invalid_bytes_keeps_genuine_replacement_characters(spark):
    text = "a\ufffdb\ufdd0c\ufdd01"
    df = spark.createDataFrame([(bytearray(text.encode() + b"\xff\xc3z"),)], "content binary")
    assert df.select(encoding.utf8_dropping(F.col("content"))).first()[0] == text + "z"
