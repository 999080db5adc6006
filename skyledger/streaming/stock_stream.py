"""Keep the quarterly stock metrics current as daily bar files arrive.

Bars stream in from a folder of files in any order; late bars for earlier
dates are allowed.  Each micro-batch

1. appends its listed-ticker bars to a bar store partitioned by ticker and
   batch id (a replayed batch overwrites only its own partitions, so a
   restart never double counts);
2. recomputes the quarterly metrics for the tickers that received bars, from
   all of their stored bars (repeated deliveries of a ticker and date are
   copies and count once), so a late bar changes its quarter, the rolling
   values that include it and the following quarters' returns;
3. publishes the complete result in one step: the recomputed tickers and all others as they were.

Reading the affected tickers' bars is a semi-join on the store's ticker
partition column, so Spark prunes the other tickers' files.  ``current_result``
reads the result published last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.market import BAR_COLUMNS, PRICE_HISTORY_DAYS, stock_quarterly
from skyledger.sources.tables import nan_to_null
from skyledger.streaming.published import Published


def stock_quarterly_stream(spark: SparkSession, src: str, store: str, result: str, checkpoint: str,
                           tickers: DataFrame, bar_schema, fmt: str = "parquet",
                           max_files_per_trigger: int = 8, as_of: dt.date | None = None) -> None:
    """Run the stream until the files present at start are processed; the result is in ``result``.

    Bars from ``as_of`` on are stored but not counted.  By default the history that counts ends with the newest bar; as it
    moves on, tickers whose oldest bars fall out of it are computed again too.
    """
    published = Published(spark, result)
    # The store is read with its schema given, so ticker folder names are never typed as numbers.
    fields = {f.name: f.dataType.simpleString() for f in bar_schema.fields}
    store_schema = ", ".join(f"`{c}` {fields[c]}" for c in BAR_COLUMNS) + ", `batch_id` int"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (nan_to_null(batch.select(*BAR_COLUMNS)).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("Ticker", "batch_id").parquet(store))
        stored = spark.read.schema(store_schema).parquet(store)
        affected = batch.select("Ticker").distinct()
        known, last = published.note("until"), batch.agg(F.max("Date")).first()[0]
        ends = [dt.date.fromisoformat(known)] if known else []
        until = as_of or max(ends + ([last + dt.timedelta(days=1)] if last else []), default=dt.date.today())
        if ends and ends[0] < until:
            first = [F.lit(day - dt.timedelta(days=PRICE_HISTORY_DAYS)) for day in (ends[0], until)]
            affected = affected.union(stored.where((F.col("Date") >= first[0]) & (F.col("Date") < first[1])).select("Ticker")).distinct()
        # A bar that was sent again replaces the one from an earlier batch.
        latest = F.max(F.struct("batch_id", *[c for c in BAR_COLUMNS if c not in ("Ticker", "Date")])).alias("bar")
        bars = (stored.join(affected, "Ticker", "left_semi").groupBy("Ticker", "Date").agg(latest)
                .select("Ticker", "Date", "bar.*").select(*BAR_COLUMNS))
        fresh = stock_quarterly(bars, tickers, until)
        previous = published.read()
        published.publish(fresh if previous is None else fresh.unionByName(previous.join(affected, "Ticker", "left_anti")), until=until.isoformat())

    bars = (spark.readStream.schema(bar_schema).format(fmt).option("maxFilesPerTrigger", max_files_per_trigger)
            .load(src))
    listed = bars.join(tickers.select("Ticker"), "Ticker", "left_semi")
    query = (listed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_result(spark: SparkSession, result: str) -> DataFrame | None:
    """The stock metrics published last; None before the first batch."""
    return Published(spark, result).read()
