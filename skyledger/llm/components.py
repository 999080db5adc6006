"""Intermediate tables, and connected components of a link table computed with joins and aggregates only."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import fresh_dir


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which ends its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that came from `stored` in this run.  Nothing may read them any more, not even a frame that was not run yet."""
    for table in tables:
        spark, path = table.sparkSession, _FOLDERS.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of `links` (columns a, b) with the smallest key it is connected to: columns key, label.

    Each step gives a key the smallest label among its neighbours and then follows that label's own label, so
    chains shrink by at least half.  Steps stop when no label changes.  Neighbours are reduced by partial
    aggregates, so a key with very many links is no burden for one task.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("least"))
                    .select("key", F.least("key", "least").alias("label")), "labels")
    step = labels
    while True:
        near = both.join(labels.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near"))
        closer = labels.join(near, "key").select("key", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("key").alias("label"), F.col("label").alias("next"))
        moved = stored(closer.join(onward, "label").select("key", "old", F.least("label", "next").alias("label")), "labels")
        discard(step)
        step, labels = moved, moved.select("key", "label")
        if moved.where("old != label").isEmpty():
            discard(both)
            return labels
