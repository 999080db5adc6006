"""Near-duplicate documents by weighted word shingles.

A text is the multiset of its runs of five words.  Each text gets a BagMinHash signature: every shingle, with its
count as weight, starts Poisson processes over the weight axis, one for the first unit and one for each further
doubling.  An event falls on a place of the axis and on one component of the signature; events beyond the count are
ignored, and each component keeps its earliest event.  Two texts agree in a component with a probability that equals
their weighted Jaccard similarity.  As events come in order of time, a text is finished once the next events of all
shingles are later than its last component.

Bands of the signature bring texts together.  Within a band each text is compared with two texts of the band, the
smallest and the largest key, and texts found similar are joined to components; then texts of one band that are not yet in one component are all
compared.  So no link between texts that share a band is lost, and a large group of copies doesn't give all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.components import connected_components, stored
from skyledger.llm.words import mix, shingles, word_chunks
from skyledger.sources.tables import load_table

BANDS, BAND_ROWS = 25, 5
SIMILARITY = 0.8
#: Bands of up to so many texts are compared pair by pair, larger ones in blocks of texts.
PAIRED_TEXTS, BLOCK_TEXTS = 32, 256
COLUMNS = 4096
ROUNDING = 1e-6
_STEP = np.uint64(0xD1342543DE82EF95)
_UNIT = 2.0 ** -53


def _counted(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts; 44 bits of each fingerprint are kept."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return keys & np.uint64((1 << 44) - 1), (keys >> np.uint64(44)).astype(np.int64), counts


def signatures(shingle: np.ndarray, owner: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures (texts x size) of weighted shingles; rows of texts without shingles are 0."""
    doublings = np.frexp((counts - 1).astype(np.float64))[1] + 1  # 1 for a count of 1, 2 for 2, 3 for 3 and 4, ...
    node = np.repeat(np.arange(len(shingle)), doublings)
    level = np.arange(len(node)) - np.repeat(np.cumsum(doublings) - doublings, doublings)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    state = mix(shingle[node] * _STEP + level.astype(np.uint64))
    weight, text, time = counts[node].astype(np.float64), owner[node], np.zeros(len(node))
    earliest = np.full(texts * size, np.inf)
    event = np.zeros(texts * size, np.uint64)
    latest = np.full(texts, np.inf)
    while len(state):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log1p(-((draw >> np.uint64(11)) * _UNIT)) / width
        going = time <= latest[text]
        if not going.all():
            state, draw, time, text, weight, low, width = (x[going] for x in (state, draw, time, text, weight, low, width))
        draw = mix(draw)
        slot = text * size + (draw % np.uint64(size)).astype(np.int64)
        place = low + width * ((draw >> np.uint64(32)) * 2.0 ** -32)
        valid = np.flatnonzero((place < weight) & (time < earliest[slot]))
        np.minimum.at(earliest, slot[valid], time[valid])
        won = valid[time[valid] == earliest[slot[valid]]]
        event[slot[won]] = draw[won]
        touched = np.unique(text[won])
        latest[touched] = earliest.reshape(texts, size)[touched].max(axis=1)
    return event.reshape(texts, size)


@F.arrow_udf(T.StructType().add("n", T.IntegerType()).add("bands", T.ArrayType(T.LongType())))
def _sketch(texts: pa.Array) -> pa.Array:
    """Number of shingles and the bands of the signature of each text."""
    sizes, bands = [], []
    for _, words, starts in word_chunks(texts):
        n = len(starts) - 1
        values, owner = shingles(words, starts)
        sizes.append(np.bincount(owner, minlength=n))
        signature = signatures(*_counted(values, owner), n, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
        band = np.arange(BANDS, dtype=np.uint64) * np.ones((n, 1), np.uint64)
        for row in range(BAND_ROWS):
            band = mix(band * _STEP + signature[:, :, row])
        bands.append(band.view(np.int64).ravel())
    sizes, bands = np.concatenate(sizes or [np.zeros(0, int)]), np.concatenate(bands or [np.zeros(0, np.int64)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(bands))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), lists], names=["n", "bands"])


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _elements(texts: pa.Array) -> pa.Array:
    """The shingle multiset of each text as a set: the k-th copy of a shingle is an element of its own."""
    sizes, elements = [], []
    for _, words, starts in word_chunks(texts):
        shingle, owner, counts = _counted(*shingles(words, starts))
        node = np.repeat(np.arange(len(shingle)), counts)
        copy = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        elements.append((mix(shingle[node] + copy.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(owner[node], minlength=len(starts) - 1))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else [0]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(elements or [np.zeros(0, np.int32)])))


def _similar(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose multisets overlap by `similarity` or more."""
    one = elements.select(F.col("key").alias("a"), F.col("elements").alias("left"))
    other = elements.select(F.col("key").alias("b"), F.col("elements").alias("right"))
    return pairs.join(one, "a").join(other, "b").where(
        (1 + similarity) * F.size(F.array_intersect("left", "right")) >= similarity * (F.size("left") + F.size("right")) - ROUNDING).select("a", "b")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each set in `left` with each in `right`, by products of incidence matrices."""
    sizes = [len(x) for x in left + right]
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, uses = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        begin, end = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sizes), COLUMNS), np.float32)
        held[row[begin:end], column[begin:end] - start] = 1
        common += held[:len(left)] @ held[len(left):].T
    return common


def _compare_blocks(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of large bands that are in different components: at least one for each two to connect.

    The texts outside a band's main component are compared with all texts of the band, block by block.
    """
    sized = members.join(elements, "key").withColumn("blocks", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")).withColumn(
        "block", F.pmod(F.hash("key"), F.col("blocks")))
    sides = [sized.where("label != main").select("band", F.col("block").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"),
                                                 F.lit(True).alias("outside"), "key", "label", "elements"),
             sized.select("band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), F.col("block").alias("j"),
                          F.lit(False).alias("outside"), "key", "label", "elements")]

    def links(block: pa.Table) -> pa.Table:
        outside = block.column("outside").to_numpy()
        keys, labels = block.column("key").to_numpy(), block.column("label").to_numpy()
        sets = block.column("elements").combine_chunks()
        sets = [sets[i].values.to_numpy() for i in range(len(sets))]
        one, other = np.flatnonzero(outside), np.flatnonzero(~outside)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if len(one) and len(other):
            common = _overlaps([sets[i] for i in one], [sets[i] for i in other])
            total = np.array([len(sets[i]) for i in one])[:, None] + np.array([len(sets[i]) for i in other])
            for x, y in np.argwhere((1 + similarity) * common.astype(float) >= similarity * total - ROUNDING).tolist():
                x, y = one[x], other[y]
                if labels[x] != labels[y]:
                    found.setdefault((labels[x], labels[y]), (keys[x], keys[y]))
        return pa.table({"a": pa.array([a for a, _ in found.values()], pa.int64()), "b": pa.array([b for _, b in found.values()], pa.int64())})

    return sides[0].union(sides[1]).groupBy("band", "i", "j").applyInArrow(links, "a long, b long")


def _classes(docs: DataFrame, id_column: str, text: str, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with text (id, digest), the class of each text (digest, label), and classes (label, id, digest, class_size).

    The id and digest of a class are those of the document that stands for it.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull()).withColumn("digest", F.unhex(F.md5("text")))
    # Each text is known by the number of one of its rows, which is fixed once it is stored.
    sketches = stored(known.select(F.monotonically_increasing_id().alias("row"), "id", "digest", _sketch("text").alias("s"))
                      .select("row", "id", "digest", "s.n", "s.bands"), "sketches")
    texts = stored(sketches.groupBy("digest").agg(F.min("row").alias("key"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "texts")
    members = stored(sketches.where("n > 0").join(texts.select(F.col("key").alias("row")), "row", "left_semi").select(
        F.explode("bands").alias("band"), F.col("row").alias("key"), "n"), "bands")
    ends = members.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    stars = stored(members.join(ends, "band"), "stars")
    pairs = stored(stars.select(F.col("least").alias("a"), F.col("key").alias("b"))
                   .union(stars.select(F.col("key").alias("a"), F.col("most").alias("b"))).where("a != b").distinct(), "pairs")
    asked = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    sources = asked.join(texts, "key").select("key", F.col("id").alias("from_id"), F.col("digest").alias("from_digest"))
    elements = stored(known.join(sources, F.col("id").eqNullSafe(F.col("from_id")) & (F.col("digest") == F.col("from_digest")))
                      .select("key", _elements("text").alias("elements")).dropDuplicates(["key"]), "elements")
    links = stored(_similar(pairs, elements, similarity), "similar")
    labels = connected_components(links)

    # Texts that share a band but are not connected yet.
    placed = stars.join(labels, "key", "left").select(
        "band", "key", "n", F.coalesce("label", "key").alias("label"))
    split = placed.groupBy("band", "label").agg(F.count(F.lit(1)).alias("texts")).groupBy("band").agg(
        F.count(F.lit(1)).alias("labels"), F.sum("texts").alias("size"), F.max_by("label", "texts").alias("main")).where("labels > 1")
    apart = stored(placed.join(split, "band"), "apart")
    few = apart.where(F.col("size") <= PAIRED_TEXTS)
    one = few.select("band", F.col("key").alias("a"), F.col("n").alias("na"), F.col("label").alias("la"))
    other = few.select("band", F.col("key").alias("b"), F.col("n").alias("nb"), F.col("label").alias("lb"))
    rest = one.join(other, "band").where(
        (F.col("la") < F.col("lb")) & (F.least("na", "nb") >= similarity * F.greatest("na", "nb"))).select("a", "b").distinct()
    rest = rest.join(pairs, ["a", "b"], "left_anti").join(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti")
    late = stored(_similar(rest, elements, similarity).union(
        _compare_blocks(apart.where(F.col("size") > PAIRED_TEXTS), elements, similarity)), "similar")
    if not late.isEmpty():
        labels = connected_components(links.union(late))

    classes = texts.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    # The document that stands for a class has its smallest id; of texts that share this id, the smallest digest decides.
    totals = classes.groupBy("label").agg(F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first"), F.sum("copies").alias("class_size"))
    return sketches.select("id", "digest"), classes.select("digest", "label"), totals.select("label", "first.id", "first.digest", "class_size")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of each document: id_column, class_id, class_size.

    Links are pairs of texts whose multisets of five-word runs have a weighted Jaccard similarity of `similarity` or
    more; a class is what links and equal texts connect, and class_id its smallest id.  A text of one to four words
    is one run.  Texts without words are only alike if equal.  A document whose text is NULL is a class of its own.
    There is one row for each input row; rows that share an id and a text are equal.
    """
    rows, classes, totals = _classes(docs, id_column, text, similarity)
    found = rows.join(classes.join(totals.select("label", F.col("id").alias("class_id"), "class_size"), "label"), "digest").select(
        "id", "class_id", "class_size")
    own = F.col(id_column)
    alone = docs.where(F.col(text).isNull()).select(own.alias("id"), own.alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return found.union(alone).withColumnRenamed("id", id_column)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and the size of the class."""
    return near_duplicate_classes(load_table(spark, root, "documents"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each class of near duplicates, all columns as they were.

    Of repeated rows and of different texts with that id, one stays.  A class without any id keeps one row, and all rows
    whose text is NULL stay.
    """
    rows, _, totals = _classes(docs, id_column, text, SIMILARITY)
    first = totals.select(F.col("id").alias("__id"), F.col("digest").alias("__digest"))
    same = F.col("digest") == F.col("__digest")
    first = stored(rows.join(first, same & F.col("id").eqNullSafe(F.col("__id"))).groupBy("__id", "__digest").agg(F.count(F.lit(1)).alias("__rows")), "kept")
    known = docs.where(F.col(text).isNotNull()).withColumn("digest__", F.unhex(F.md5(text)))
    same = (F.col("digest__") == F.col("__digest")) & F.col(id_column).eqNullSafe(F.col("__id"))
    # Only documents that occur in several rows are shuffled to keep one of these.
    once, repeated = (known.join(first.where(rows), same, "left_semi") for rows in ("__rows = 1", "__rows > 1"))
    return once.union(repeated.dropDuplicates(["digest__"])).select(docs.columns).union(docs.where(F.col(text).isNull()))
