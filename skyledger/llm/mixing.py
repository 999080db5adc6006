"""Mix sources of text to target weights.

Sources hang in a tree, by default domain, language, source.  A token budget flows down from the root: each node shares
its budget among its children by weight, none gets more than its documents hold in `max_epochs` passes, and what one
child can't use goes to its siblings.  Only if all children are full does the rest go to the parent's own siblings.
Each source then gives whole passes over its documents and, of one more pass in seeded order, the longest prefix that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.components import stored
from skyledger.sources.tables import load_table

LEVELS = ("domain", "lang", "source")
#: Relative target weights of nodes, by path; a node that isn't named weighs 1.
TARGET_WEIGHTS = {"books": 3.0, "web": 2.0, "books/en": 2.0, "web/en": 2.0}
BUCKET_ROWS = 10_000


def token_count(text: Column) -> Column:
    """Runs of characters between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_domain(source: Column) -> Column:
    """Domain of a source: sources are dealt to the four domains by the number in their name, others are `other`."""
    number = F.regexp_extract(source, r"([0-9]{1,9})$", 1).try_cast("int")
    names = F.array(*[F.lit(x) for x in ("web", "books", "news", "forums")])
    return F.coalesce(F.get(names, number % 4), F.lit("other"))


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's `budget` among its nodes by `weight`, none above its `room`: adds `given`.

    In order of room for weight, a node's level is what each unit of weight would get if all nodes before it
    were full.  The highest level is the true one.
    """
    order = Window.partitionBy(*parent).orderBy(F.coalesce(F.try_divide("room", "weight"), F.lit(float("inf"))), "path")
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("level", F.try_divide(F.col("budget") - before, weight))
    level = F.coalesce(F.max("level").over(Window.partitionBy(*parent)), F.lit(0.0))
    return levels.withColumn("given", F.greatest(F.lit(0.0), F.least("room", F.col("weight") * level))).drop("level")


def source_budgets(leaves: DataFrame, levels: tuple[str, ...], weights: dict[str, float], budget: float, max_epochs: int) -> DataFrame:
    """Tokens to take from each leaf; `leaves` has one row for each, with `tokens`."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    above = None
    for depth in range(1, len(levels) + 1):
        names = list(levels[:depth])
        nodes = leaves.groupBy(*names).agg((F.sum("tokens") * float(max_epochs)).alias("room")).withColumn("path", F.concat_ws("/", *names))
        nodes = nodes.withColumn("weight", F.coalesce(F.try_element_at(table, F.col("path")), F.lit(1.0)) if weights else F.lit(1.0))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if above is None else nodes.join(above, names[:-1])
        above = _share(nodes, names[:-1]).select(*names, F.col("given").alias("budget"))
    return above


def mix_documents(docs: DataFrame, levels: dict[str, Column], weights: dict[str, float], id_column: str = "doc_id", text: str = "text",
                  budget_share: float = 1.0, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """How often each document is used: id_column, the levels, tokens, epochs (0: not at all).

    The budget is `budget_share` times all tokens there are.  A NULL level counts as the empty name.  Documents without
    tokens are not used.  Documents of one pass stand in the order of a seeded hash of their id, then of id and tokens.
    """
    names = tuple(levels)
    rows = stored(docs.select(F.col(id_column).alias("id"), token_count(F.col(text)).alias("tokens"),
                              *[F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()]), "tokens")
    leaves = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaves.join(source_budgets(leaves, names, weights, budget_share * total, max_epochs), list(names)).select(
        *names, F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets"),
        # Rounding must not cost a leaf a pass that it was given in full.
        F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-3, F.col("tokens"))), F.lit(0)).alias("passes"),
        F.col("budget"), F.col("tokens").alias("held"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("passes"), F.col("id")), 11) / F.lit(float(1 << 53))
    dealt = rows.join(plan, list(names)).withColumn("place", place).withColumn("bucket", F.floor(F.col("place") * F.col("buckets")))
    sums = dealt.groupBy(*names, "bucket").agg(F.sum("tokens").alias("sum"))
    order = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*names, "bucket", F.coalesce(F.sum("sum").over(order), F.lit(0)).alias("before"))
    within = Window.partitionBy(*names, "bucket").orderBy("place", "id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("tokens").over(within)
    more = (reached <= F.col("budget") - F.col("passes") * F.col("held") + 1e-3).cast("int")
    return dealt.join(sums, [*names, "bucket"]).select(
        F.col("id").alias(id_column), *names, "tokens", F.when(F.col("tokens") > 0, F.col("passes").cast("int") + more).otherwise(0).alias("epochs"))


def default_levels() -> dict[str, Column]:
    return {"domain": source_domain(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its place in the source tree, its tokens and how often the mixture uses it."""
    return mix_documents(load_table(spark, root, "documents"), default_levels(), TARGET_WEIGHTS)


def apply_mixture(docs: DataFrame, budget_share: float = 2.0) -> DataFrame:
    """The documents that the mixture uses, with the column `epochs`; it replaces one of that name.

    Rows that share an id, or have none, are used equally often.
    """
    used = mix_documents(docs, default_levels(), TARGET_WEIGHTS, budget_share=budget_share).where("epochs > 0").groupBy(
        F.col("doc_id").alias("__id")).agg(F.max("epochs").alias("epochs"))
    return docs.drop("epochs").join(used, F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id")
