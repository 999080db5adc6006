"""Readers, writers, input checks and streaming jobs, round-tripped through fresh folders."""

import datetime as dt
import io
import os
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from skyledger.plans.extract import extract_schedule
from skyledger.plans.market import BAR_COLUMNS, stock_quarterly
from skyledger.sources.audit import audit_inputs, require_inputs
from skyledger.sources.csv import read_csv_typed
from skyledger.sources.sinks import export_tables, write_csv, write_csv_unquoted
from skyledger.sources.tables import load_table
from skyledger.sources.zipped import open_members, read_zipped_csv
from skyledger.streaming.arrivals import clean_on_arrival
from skyledger.streaming.stock_stream import current_result, stock_quarterly_stream
from tests.oracle import data_dir


def test_csv_binds_by_header_name(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as fh:
        fh.write("B,A\n1,2\n")
    out = read_csv_typed(spark, path, {"A": "int", "B": "int"}).first()
    assert (out["A"], out["B"]) == (2, 1)


def test_csv_missing_tokens_and_whole_decimals(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as fh:
        fh.write("n,x,s,extra\n3.0,NA,None,keep\n4,2.5,,\n3.5,nan,text,N/A\n")
    got = [tuple(r) for r in read_csv_typed(spark, path, {"n": "int", "x": "double", "s": "string"}).collect()]
    assert got == [(3, None, None, "keep"), (4, 2.5, None, None), (None, None, "text", None)]


def test_unquoted_csv_refuses_a_delimiter(spark, scratch):
    df = spark.createDataFrame([("a,b",)], "v string")
    with pytest.raises(Exception):
        write_csv_unquoted(df, os.path.join(scratch, "out"))
    ok = spark.createDataFrame([("ab",)], "v string")
    assert write_csv_unquoted(ok, os.path.join(scratch, "ok")) == 1


def test_export_continues_past_a_failing_table(spark, scratch):
    good = spark.createDataFrame([(1,), (2,)], "v int")

    def broken():
        raise ValueError("cannot build")

    out = {r["table"]: (r["status"], r["rows"]) for r in
           export_tables(spark, {"good": lambda: good, "bad": broken}, scratch).collect()}
    assert out == {"good": ("ok", 2), "bad": ("failed", None)}
    assert spark.read.option("header", True).csv(os.path.join(scratch, "good")).count() == 2


def test_write_csv_round_trip_keeps_quotes(spark, scratch):
    # Made-up carrier names for the test, one with a comma and one with a quote.
    df = spark.createDataFrame([("Air, Inc.", 1), ('Say "hi" Air', 2)], "name string, n int")
    assert write_csv(df, os.path.join(scratch, "q")) == 2
    back = read_csv_typed(spark, os.path.join(scratch, "q"), {"name": "string", "n": "int"})
    assert sorted(tuple(r) for r in back.collect()) == sorted([("Air, Inc.", 1), ('Say "hi" Air', 2)])


def test_zip_member_is_read_from_every_archive(spark, scratch):
    for i, body in enumerate(["a,b\n1,x\n2,y\n", "b,a\nz,3\n"]):
        with zipfile.ZipFile(os.path.join(scratch, f"f{i}.zip"), "w") as archive:
            archive.writestr("data.csv", body)
            archive.writestr("readme.txt", "not data\n")
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("ignored\n")
    before = sorted(os.listdir(scratch))
    out = read_zipped_csv(spark, scratch, "data.csv", {"a": "int", "b": "string"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y"), (3, "z")]
    assert sorted(os.listdir(scratch)) == before


class Pipe(io.RawIOBase):
    """A file that can't be rewound, so that sizes are written after each member."""

    def __init__(self):
        self.data = b""

    def writable(self):
        return True

    def write(self, data):
        self.data += bytes(data)
        return len(data)


@pytest.mark.parametrize("piece", [1, 7, 100_000])
def test_zip_members_are_read_from_pieces(piece):
    long = "x,y\n" * 5000
    packed, piped = io.BytesIO(), Pipe()
    for target in (packed, piped):
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("readme.txt", "not data PK\x03\x04")
            archive.writestr("a/data.csv", long)
            with archive.open("b/data.csv", "w", force_zip64=True) as member:
                member.write(b"second")
            archive.writestr("c/data.csv", "")
            if target is packed:
                archive.writestr(zipfile.ZipInfo("data.csv"), "stored")
        data = target.getvalue() if target is packed else target.data
        pieces = [data[i:i + piece] for i in range(0, len(data), piece)]
        found = [b"".join(content).decode() for content in open_members(pieces, "data.csv")]
        assert found == [long, "second", ""] + ["stored"] * (target is packed)
    with pytest.raises(ValueError, match="ends within"):
        list(map(list, open_members([data[:len(data) // 3]], "data.csv")))


def test_audit_never_matches_by_prefix(spark, scratch):
    for name in ("sched_p1a.parquet", "other.csv"):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("x")
    report = audit_inputs(spark, scratch, ["sched_p1", "sched_p1a", "sched_p1a"])
    got = {r["name"]: (r["found"], r["bytes"]) for r in report.collect()}
    assert got == {"sched_p1": (False, None), "sched_p1a": (True, 1)}
    with pytest.raises(FileNotFoundError, match="sched_p1"):
        require_inputs(report)


def test_extract_names_a_missing_keep_list_column(spark):
    df = spark.createDataFrame([("AA", 2020)], "UNIQUE_CARRIER string, YEAR int")
    with pytest.raises(ValueError, match="AIRLINE_ID"):
        extract_schedule(df, "b1")


def test_clean_on_arrival_processes_each_file_once(spark, scratch):
    root = data_dir("0.001")
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    tickers = load_table(spark, root, "tickers")
    shutil.copyfile(f"{root}/sched_p1_2.parquet", os.path.join(landing, "first.parquet"))
    assert clean_on_arrival(spark, landing, out, "p1_2", ckpt, tickers) == 1
    assert clean_on_arrival(spark, landing, out, "p1_2", ckpt, tickers) == 0
    shutil.copyfile(f"{root}/sched_p1_2.parquet", os.path.join(landing, "second.parquet"))
    assert clean_on_arrival(spark, landing, out, "p1_2", ckpt, tickers) == 1
    assert sorted(os.listdir(out)) == ["first.parquet", "second.parquet"]
    assert "MISC_REV" not in spark.read.parquet(os.path.join(out, "first.parquet")).columns


def test_stock_stream_with_late_bars_equals_batch(spark, scratch):
    root = data_dir("0.001")
    bars = load_table(spark, root, "daily_bars")
    tickers = load_table(spark, root, "tickers")
    landing = os.path.join(scratch, "landing")
    part = F.abs(F.hash("Date")) % 2
    bars.where(part == 0).write.parquet(os.path.join(landing, "chunk_0"))
    args = (f"{landing}/chunk_*/*.parquet", os.path.join(scratch, "store"), os.path.join(scratch, "result"),
            os.path.join(scratch, "ckpt"), tickers, bars.schema)
    stock_quarterly_stream(spark, *args)
    bars.where(part == 1).write.parquet(os.path.join(landing, "chunk_1"))
    stock_quarterly_stream(spark, *args)
    streamed = current_result(spark, os.path.join(scratch, "result"))
    batch = stock_quarterly(bars.select(*BAR_COLUMNS), tickers, dt.date(2025, 1, 1))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_csv_type_inference_for_undeclared_columns(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as fh:
        fh.write("id,amount,label,whole\n1,2.5,x,3.0\n2,NA,y,\n3,4,z,5\n")
    out = read_csv_typed(spark, path, {"id": "int"}, infer=True)
    types = dict(out.dtypes)
    assert types == {"id": "int", "amount": "double", "label": "string", "whole": "bigint"}
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.5, "x", 3), (2, None, "y", None), (3, 4.0, "z", 5)]


def test_clean_on_arrival_reads_csv_snapshots(spark, scratch):
    from skyledger.sources.sinks import write_csv

    root = data_dir("0.001")
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    table = load_table(spark, root, "sched_p1_2")
    staged = os.path.join(scratch, "staged")
    write_csv(table.coalesce(1), staged)
    os.makedirs(landing)
    part = [f for f in os.listdir(staged) if f.endswith(".csv")][0]
    shutil.copyfile(os.path.join(staged, part), os.path.join(landing, "T_F41SCHEDULE_P12.csv"))
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    tickers = load_table(spark, root, "tickers")
    assert clean_on_arrival(spark, landing, out, "p1_2", ckpt, tickers, pattern="*.csv", csv_types=types) == 1
    from skyledger.plans.cleaning import clean_schedule
    expected = clean_schedule(table, "p1_2", tickers, sparse_threshold=50.0)
    got = spark.read.parquet(os.path.join(out, "T_F41SCHEDULE_P12.csv"))
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_audit_lists_folders_and_reports_all_missing(spark, scratch):
    os.makedirs(os.path.join(scratch, "sched_b1.parquet"))
    for part in ("part-0.parquet", "part-1.parquet"):
        with open(os.path.join(scratch, "sched_b1.parquet", part), "w") as fh:
            fh.write("abc")
    got = {r["name"]: (r["found"], r["bytes"]) for r in audit_inputs(spark, scratch, ["sched_b1"]).collect()}
    assert got == {"sched_b1": (True, 6)}
    none = {r["name"]: r["found"] for r in audit_inputs(spark, scratch, ["tickers", "daily_bars"]).collect()}
    assert none == {"tickers": False, "daily_bars": False}


def test_stock_stream_recomputes_only_tickers_with_new_bars(spark, scratch):
    root = data_dir("0.01")
    bars = load_table(spark, root, "daily_bars")
    tickers = load_table(spark, root, "tickers")
    listed = bars.join(tickers.select("Ticker"), "Ticker", "left_semi")
    late_ticker = listed.groupBy("Ticker").count().orderBy(F.desc("count"), "Ticker").first()["Ticker"]
    late = (F.col("Ticker") == late_ticker) & (F.col("Date") >= F.lit(dt.date(2018, 1, 1)))
    landing = os.path.join(scratch, "landing")
    bars.where(~late).write.parquet(os.path.join(landing, "chunk_0"))
    args = (f"{landing}/chunk_*/*.parquet", os.path.join(scratch, "store"), os.path.join(scratch, "result"),
            os.path.join(scratch, "ckpt"), tickers, bars.schema)
    stock_quarterly_stream(spark, *args)
    bars.where(late).write.parquet(os.path.join(landing, "chunk_1"))
    stock_quarterly_stream(spark, *args)
    streamed = current_result(spark, os.path.join(scratch, "result"))
    batch = stock_quarterly(bars.select(*BAR_COLUMNS), tickers, dt.date(2025, 1, 1))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_empty_requests_return_empty_results(spark, scratch):
    from skyledger.plans.market import price_history

    assert audit_inputs(spark, scratch, []).count() == 0
    bars = load_table(spark, data_dir("0.001"), "daily_bars")
    assert price_history(bars, "AXWN", [], [1]).count() == 0
