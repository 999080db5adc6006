"""Keep the carrier scorecard current while filings arrive.

The four schedules behind it are read as one stream with one checkpoint, so a batch may hold files of any of them.  Each batch

1. adds the rows that were never received before to a store of filings; a copy is recognised whichever file it comes in, so
   delivering a file twice adds nothing;
2. computes the scorecard of the carrier-quarters that got new rows, from all of their stored filings;
3. publishes the complete scorecard: these quarters, and all others as they were.

The store is laid out by batch and year.  A batch that is repeated after a failure replaces its own rows only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import K3, LISTED_CARRIERS
from skyledger.functions.scalar import quarter_of_month
from skyledger.functions.sqltext import all_present, ident
from skyledger.operators.projections import copy_free, filter_carrier_codes
from skyledger.plans.kpis import carrier_scorecard
from skyledger.sources.tables import nan_to_null
from skyledger.streaming.published import Published

SCHEDULES = ("p1_2", "t1", "p12a", "p1a")


def _quarters(rows: DataFrame, name: str) -> DataFrame:
    """The carrier-quarters of filings; traffic and employment are filed by month."""
    quarter = quarter_of_month("MONTH") if name in ("t1", "p1a") else F.col("QUARTER")
    return rows.select("UNIQUE_CARRIER", "YEAR", quarter.alias("QUARTER"))


class FilingStore:
    """All distinct filings received of one schedule."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema):
        self.spark, self.folder, self.name = spark, f"{folder.rstrip('/')}/{name}", name
        self.columns = schema.fieldNames()
        self.schema = ", ".join([f"{ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields] + ["__batch bigint"])

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def rows_of(self, quarters: DataFrame, before: int) -> DataFrame:
        """Stored filings of some carrier-quarters, received in batches before the given one."""
        rows = self._read().where(F.col("__batch") < before)
        on = quarters.select(F.col("UNIQUE_CARRIER").alias("__c"), F.col("YEAR").alias("__y"), F.col("QUARTER").alias("__q"))
        quarter = quarter_of_month("MONTH") if self.name in ("t1", "p1a") else F.col("QUARTER")
        same = (F.col("UNIQUE_CARRIER") == F.col("__c")) & (F.col("YEAR") == F.col("__y")) & (quarter == F.col("__q"))
        return rows.join(on, same, "left_semi").select(*[ident(c) for c in self.columns])

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows that no earlier batch brought; returns their carrier-quarters."""
        rows = rows.distinct()
        target = f"{self.folder}/__batch={batch}"
        if batch > 0:
            rows = rows.subtract(self.rows_of(_quarters(rows, self.name).distinct(), batch))
        # Few files a year, but more than one where a year holds many rows.
        rows.hint("rebalance", "YEAR").write.mode("overwrite").partitionBy("YEAR").parquet(target)
        return _quarters(self._read().where(F.col("__batch") == batch), self.name)


def follow_scorecard(spark: SparkSession, sources: Mapping[str, str], schemas: Mapping, store: str, result: str, checkpoint: str,
                     carriers: Iterable[str] = LISTED_CARRIERS, max_files_per_trigger: int = 8) -> None:
    """Take in all files that are there and were not read before, then stop; ``current_scorecard`` reads the result.

    ``sources`` and ``schemas`` name the landing folder (Parquet files, also in folders below it) and the columns of each
    schedule of ``SCHEDULES``.
    Files may come in any order and split rows in any way.  Filings of other carriers, and those without
    carrier, year or period, are ignored.
    """
    codes = list(carriers)
    stores = {name: FilingStore(spark, store, name, schemas[name]) for name in SCHEDULES}
    published = Published(spark, result)

    def arriving(name: str) -> DataFrame:
        rows = nan_to_null(spark.readStream.schema(schemas[name]).option("maxFilesPerTrigger", max_files_per_trigger)
                           .option("recursiveFileLookup", True).parquet(sources[name]))
        keys = ("UNIQUE_CARRIER", "YEAR", "MONTH" if name in ("t1", "p1a") else "QUARTER")
        rows = filter_carrier_codes(rows, codes).where(all_present(keys))
        # One column for each schedule, of which the named one is filled.
        return rows.select(F.lit(name).alias("schedule"),
                           *[(F.struct(*[ident(c) for c in rows.columns]) if other == name
                              else F.lit(None).cast(schemas[other])).alias(other) for other in SCHEDULES])

    def take_in(batch: DataFrame, batch_id: int) -> None:
        kept = [batch.persist()]
        try:
            # Reads the files once; the plans below use the batch in several places at a time, and each would begin to read them.
            batch.count()
            touched = [stores[name].add(batch.where(F.col("schedule") == name).select(f"{name}.*"), batch_id) for name in SCHEDULES]
            # The joins below all need these keys, at most one for each carrier and quarter; kept, they are read from the store once.
            quarters = reduce(DataFrame.union, touched).distinct().coalesce(1).persist()
            kept.append(quarters)
            years = [row["YEAR"] for row in quarters.select("YEAR").distinct().collect()]
            previous = published.read()
            if previous is not None and not years:
                return
            # With the years named, Spark skips the files of all others.
            filings = [stores[name].rows_of(quarters, batch_id + 1).where(F.col("YEAR").isin(years)) for name in SCHEDULES]
            fresh = carrier_scorecard(*map(copy_free, filings), carriers=codes)
            published.publish(fresh if previous is None else fresh.unionByName(previous.join(quarters, list(K3), "left_anti")))
        finally:
            for table in kept:
                table.unpersist()

    stream = reduce(DataFrame.union, [arriving(name) for name in SCHEDULES])
    stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def current_scorecard(spark: SparkSession, result: str) -> DataFrame | None:
    """The scorecard published last; None if nothing has arrived yet."""
    return Published(spark, result).read()
