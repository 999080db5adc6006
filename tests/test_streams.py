"""Streamed results equal those over everything received, however it is delivered."""

import datetime as dt
import os
import random
import re

from pyspark.sql import functions as F

from skyledger.catalog import LISTED_CARRIERS
from skyledger.plans import forecast, market
from skyledger.plans.kpis import carrier_scorecard
from skyledger.plans.market import day_after_last_bar, stock_quarterly
from skyledger.sources.tables import load_table, nan_to_null
from skyledger.streaming.live_scorecard import SCHEDULES, FilingStore, current_scorecard, follow_scorecard
from skyledger.streaming.published import Published
from skyledger.streaming.stock_stream import current_result, stock_quarterly_stream
from tests.oracle import data_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_any_order_restart_and_second_delivery(spark, scratch):
    tables = {name: load_table(spark, data_dir("0.001"), f"sched_{name}") for name in SCHEDULES}
    sources = {name: f"{scratch}/landing/{name}" for name in SCHEDULES}
    schemas = {name: df.schema for name, df in tables.items()}
    draw = random.Random(4)
    deliveries = []
    for name, df in tables.items():
        os.makedirs(sources[name])
        rows = df.withColumn("part", F.pmod(F.hash(*df.columns), F.lit(3)))
        # Part 0 comes twice in different files, so copies meet across files.
        deliveries += [(name, rows.where(F.col("part").isin(parts)).drop("part")) for parts in ([0], [1, 0], [2])]
    draw.shuffle(deliveries)

    def run():
        follow_scorecard(spark, sources, schemas, f"{scratch}/store", f"{scratch}/result", f"{scratch}/checkpoint", max_files_per_trigger=2)

    def deliver(items, label):
        for i, (name, rows) in enumerate(items):
            rows.coalesce(1).write.parquet(f"{sources[name]}/{label}-{i}")

    deliver(deliveries[:5], "first")
    run()
    deliver(deliveries[5:], "second")
    run()  # a restart from the checkpoint
    want = rows_of(carrier_scorecard(*[tables[name] for name in SCHEDULES]))
    assert rows_of(current_scorecard(spark, f"{scratch}/result")) == want and want
    version = Published(spark, f"{scratch}/result")._pointer()
    deliver(deliveries, "again")
    run()
    assert rows_of(current_scorecard(spark, f"{scratch}/result")) == want
    assert Published(spark, f"{scratch}/result")._pointer() == version, "nothing new, so nothing is published"


def test_odd_filings_and_what_a_batch_reads(spark, scratch, monkeypatch):
    """A batch holds only filings that can count, and reads each store once, there only the files of the years it touches."""
    tables, sources = {}, {name: f"{scratch}/landing/{name}" for name in SCHEDULES}
    for name in SCHEDULES:
        df = load_table(spark, data_dir("0.001"), f"sched_{name}").where("YEAR IN (2012, 2013)")
        period = "MONTH" if name in ("t1", "p1a") else "QUARTER"
        measure = next(c for c, kind in reversed(df.dtypes) if kind == "double")
        # Made up for the test: filings without carrier, year or period, of an unknown carrier, without a measure, and copies.
        odd = [df.withColumn(c, F.lit(None).cast(df.schema[c].dataType)) for c in ("UNIQUE_CARRIER", "YEAR", period, measure)]
        odd += [df.withColumn("UNIQUE_CARRIER", F.lit("")), df.withColumn(measure, F.lit(float("nan"))), df]
        for rows in odd:
            df = df.union(rows.limit(20))
        tables[name] = df.withColumn("usable", F.col("UNIQUE_CARRIER").isin(*LISTED_CARRIERS) & F.col("YEAR").isNotNull() & F.col(period).isNotNull()).localCheckpoint()
    held, plans, add, publish = [], [], FilingStore.add, Published.publish

    def watched(self, rows, batch):
        out = add(self, rows, batch)
        held.append(rows._jdf.queryExecution().withCachedData().collectLeaves().apply(0).cacheBuilder().rowCountStats().value())
        return out

    def watched_publish(self, table, **notes):
        plans.append(table._jdf.queryExecution().optimizedPlan())
        publish(self, table, **notes)

    monkeypatch.setattr(FilingStore, "add", watched)
    monkeypatch.setattr(Published, "publish", watched_publish)
    schemas = {name: df.drop("usable").schema for name, df in tables.items()}
    for i, part in enumerate(("YEAR IS DISTINCT FROM 2012", "YEAR = 2012")):
        for name, df in tables.items():
            df.where(part).drop("usable").coalesce(1).write.parquet(f"{sources[name]}/{i}")
        follow_scorecard(spark, sources, schemas, f"{scratch}/store", f"{scratch}/result", f"{scratch}/checkpoint")
        assert {*held[-len(SCHEDULES):]} == {sum(df.where(part).where("usable").count() for df in tables.values())}
    want = carrier_scorecard(*[nan_to_null(tables[name].drop("usable")) for name in SCHEDULES])
    assert rows_of(current_scorecard(spark, f"{scratch}/result")) == rows_of(want) and not want.isEmpty()
    leaves = plans[-1].collectLeaves()
    files = [node for node in (leaves.apply(i).nodeName() for i in range(leaves.size())) if node.startswith("LogicalRelation")]
    assert len(files) == len(SCHEDULES) + 1, "four stores and the scorecard before"
    assert len(re.findall(r"YEAR#\d+ = 2012", plans[-1].toString())) >= len(SCHEDULES)


def test_published_versions(spark, scratch):
    table = Published(spark, f"{scratch}/table")
    assert table.read() is None and table.note("end", 7) == 7
    stranger = f"{scratch}/table/version-of-another"
    spark.range(1).write.parquet(stranger)
    for n in range(1, 6):
        before = table.read()
        table.publish(spark.range(n) if before is None else before.union(spark.range(1)), end=n)
        assert table.read().count() == n and table.note("end") == n
        if before is not None:
            assert before.count() == n - 1, "a reader can finish with the version it has"
    versions = [f for f in os.listdir(f"{scratch}/table") if f.startswith("version-")]
    assert len(versions) == 3 and os.path.exists(stranger)


def test_stock_history_moves_on_with_the_newest_bar(spark, scratch):
    """A bar of one ticker moves the history's begin, so another ticker loses its oldest quarter."""
    columns = "Ticker string, Date date, High double, Low double, Close double, Volume double"
    tickers = spark.createDataFrame([("A", "AA", "Air A"), ("B", "BB", "Air B")], "Ticker string, UNIQUE_CARRIER string, UNIQUE_CARRIER_NAME string")
    first = [("A", dt.date(1990, 1, 10), 2.0, 1.0, 1.5, 5.0), ("A", dt.date(2020, 1, 10), 2.0, 1.0, 1.5, 5.0), ("B", dt.date(2023, 5, 1), 3.0, 1.0, 2.0, 5.0)]
    second = [("B", dt.date(2024, 5, 1), 3.0, 1.0, 2.5, 5.0)]
    args = (f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/result", f"{scratch}/checkpoint", tickers,
            spark.createDataFrame([], columns).schema)
    for i, bars in enumerate((first, second)):
        spark.createDataFrame(bars, columns).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        stock_quarterly_stream(spark, *args)
        everything = spark.createDataFrame(first + second * i, columns)
        assert rows_of(current_result(spark, f"{scratch}/result")) == rows_of(stock_quarterly(everything, tickers, day_after_last_bar(everything)))
    assert {r["YEAR"] for r in current_result(spark, f"{scratch}/result").collect()} == {2020, 2023, 2024}


def test_published_stock_jobs_end_on_the_same_day(spark, scratch):
    """Bars from 2025 on change none of the jobs that describe the published stock metrics."""
    root = data_dir("0.001")
    for name in ("tickers", "daily_bars"):
        table = load_table(spark, root, name)
        if name == "daily_bars":
            table = table.union(table.where("Date >= '2024-10-01'").withColumn("Date", F.date_add("Date", 120)).select(*table.columns))
        table.write.parquet(f"{scratch}/{name}.parquet")
    for job in (market.stock_collection_summary_job, market.industry_trend_job, forecast.forecast_prices_job):
        assert rows_of(job(spark, scratch)) == rows_of(job(spark, root))
