"""Window-based operators: period-over-period change, group means, ranks and terciles.

Every window here is partitioned by a key whose group size has a known bound
(one carrier's quarters or months, one ticker's bars), or works on a table
with one row per carrier.  Global orderings (terciles) are computed without a
single-partition window: rows are range-partitioned by the sort key, each
partition's total is computed, and a running offset per partition (a table
with one row per partition) is added to the position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.scalar import quarter_index, ratio


def previous_period_value(value: str, entity: str = "UNIQUE_CARRIER", year: str = "YEAR",
                          quarter: str = "QUARTER") -> Column:
    """The same entity's value for the immediately preceding calendar quarter, else NULL.

    Expects one row per entity and quarter.  The window holds one entity's
    quarters (at most four per year), so its size is bounded by the time span.
    """
    idx = quarter_index(year, quarter)
    w = Window.partitionBy(entity).orderBy(idx)
    return F.when(F.lag(idx).over(w) == idx - 1, F.lag(F.col(value)).over(w))


def period_change(df: DataFrame, value: str, change: str, growth: str,
                  entity: str = "UNIQUE_CARRIER") -> DataFrame:
    """Add change and growth against the previous calendar quarter (NULL across a gap)."""
    prev = previous_period_value(value, entity)
    out = df.withColumn("__prev", prev)
    out = out.withColumn(change, F.col(value) - F.col("__prev"))
    out = out.withColumn(growth, ratio(change, "__prev"))
    return out.drop("__prev")


def group_means(df: DataFrame, by: str, values: dict[str, str]) -> DataFrame:
    """Attach several per-key means (``{alias: column}``) with one aggregate and one join.

    Written as an aggregate joined back rather than a window over ``by``: the
    aggregate is combined map-side, so one key holding a large share of the
    rows does not land in one task; AQE broadcasts the small per-key table or
    splits skewed join partitions.  Rows with a NULL key get NULL.
    """
    means = df.groupBy(by).agg(*[F.avg(v).alias(a) for a, v in values.items()]).where(F.col(by).isNotNull())
    return df.join(means, on=by, how="left")


def exclusive_prefix_sum(df: DataFrame, order: Sequence[Column], weight: Column | str,
                         out: str, partitions: int | None = None, bounded: bool = False,
                         total_out: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows that sort before this row.

    ``order`` must be a total order (break ties with unique columns).  The work
    is distributed: a range exchange sorts rows into partitions, a tiny table
    with one row per partition carries the running offsets and is broadcast
    (its size is the partition count), and a window inside each partition adds
    the local running sum.  ``total_out`` also adds the grand total of the
    weights, taken from the same per-partition table.
    """
    w_col = F.col(weight) if isinstance(weight, str) else weight
    if bounded:
        # The caller guarantees a small table (for example one row per listed
        # carrier): a single ordered window is cheaper than the range exchange.
        before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        added = {out: F.coalesce(F.sum(w_col).over(before), F.lit(0))}
        if total_out:
            added[total_out] = F.sum(w_col).over(Window.partitionBy(F.lit(1)))
        return df.withColumns(added)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("__w", w_col)
              .repartitionByRange(n, *order)
              .withColumn("__part", F.spark_partition_id()))
    totals = ranged.groupBy("__part").agg(F.sum("__w").alias("__ptotal"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("__part", F.coalesce(F.sum("__ptotal").over(running), F.lit(0)).alias("__poff"),
                            F.sum("__ptotal").over(everything).alias("__grand"))
    local_w = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum("__w").over(local_w), F.lit(0)))
    # The offset table has one row per partition, a size fixed by ``partitions``.
    joined = local.join(F.broadcast(offsets), "__part")
    joined = joined.withColumn(out, F.col("__poff") + F.col("__local"))
    if total_out:
        joined = joined.withColumn(total_out, F.col("__grand"))
    return joined.drop("__w", "__part", "__ptotal", "__poff", "__local", "__grand")


def ntile_bucket(position: Column, total: Column, buckets: int) -> Column:
    """ntile over a zero-based position among ``total`` rows: sizes differ by at most one, earlier buckets larger."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    first = F.floor(position / (q + 1)) + 1
    rest = r + F.floor(F.try_divide(position - big, q)) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def ntile_distributed(df: DataFrame, order: Sequence[Column], buckets: int, out: str) -> DataFrame:
    """``ntile(buckets)`` over the whole frame in ``order`` without a single-partition window."""
    ranked = exclusive_prefix_sum(df, order, F.lit(1).cast("long"), "__pos", total_out="__total")
    return ranked.withColumn(out, ntile_bucket(F.col("__pos"), F.col("__total"), buckets)).drop("__pos", "__total")


SIZE_LABELS = ("Small", "Medium", "Large")


def size_label(bucket: Column) -> Column:
    return F.when(bucket == 1, SIZE_LABELS[0]).when(bucket == 2, SIZE_LABELS[1]).otherwise(SIZE_LABELS[2])


def size_tercile(panel: DataFrame, value: str = "avg_revenue", entity: str = "UNIQUE_CARRIER",
                 within: Sequence[str] = ("YEAR", "QUARTER"), per: str = "row",
                 out: str = "airline_size", bounded_entities: bool = False) -> DataFrame:
    """Small, Medium or Large by tercile of ``value``, ascending with NULL first.

    ``per='row'`` cuts panel rows (every row of an entity shares its value, so
    ties are broken by entity, then by ``within``); ``per='carrier'`` cuts
    entities, each counted once.  The first two columns of ``within`` are the
    period.  Positions come from a prefix sum over a table with one row per
    entity and period, so only rows of one period of one entity are numbered
    in one task.  ``bounded_entities`` declares that the entity set is small
    (the panel holds only listed carriers), which allows a single ordered
    window over that table instead of the distributed prefix sum.
    """
    by = [entity, *within[:2]] if per == "row" else [entity]
    groups = panel.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.max(value).alias("__v"))
    order = [F.col("__v").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in by]]
    weight = "__n" if per == "row" else F.lit(1).cast("long")
    offsets = exclusive_prefix_sum(groups, order, weight, "__off", bounded=bounded_entities, total_out="__total")
    offsets = offsets.select(*[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)], "__off", "__total")
    rows = panel.join(offsets, [F.col(c).eqNullSafe(F.col(f"__by{i}")) for i, c in enumerate(by)], "left")
    if per == "row":
        # Ascending order puts NULLs first by default.
        ties = [F.expr("`" + c.replace("`", "``") + "`") for c in within[2:]] or [F.lit(1)]
        pos = F.col("__off") + F.row_number().over(Window.partitionBy(*by).orderBy(*ties)) - 1
    else:
        pos = F.col("__off")
    keep = [F.expr("`" + c.replace("`", "``") + "`") for c in panel.columns]
    return rows.select(*keep, size_label(ntile_bucket(pos, F.col("__total"), 3)).alias(out))
