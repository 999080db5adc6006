"""Language identification with string kernels.

Two texts are as alike as the share of letter n-grams (one to three letters, each counted once) that they have in
common: the blended-spectrum presence kernel.  A few labelled texts serve as landmarks; the kernel against them gives
each text a short feature vector (the Nyström approximation), and one ridge regression for each language, over all labelled
texts, separates it from the rest.  Texts are scored in batches of matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.tables import load_table

UNDETERMINED = "und"
#: So many texts of each language, drawn at random, are landmarks.
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-3
#: Texts that score below this quantile of labelled texts in their language are in no known language; it is taken over texts
#: that the classifier was not fitted on.
LOW_SCORES = 0.005
_GRAMS = 64 + 64 ** 2 + 64 ** 3
_BATCH = 128


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A code below 64 for every code point: 1-26 for a-z in either case, 27-63 for other letters, 0 for the rest."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return codes


def flags_of(grams: np.ndarray) -> np.ndarray:
    """Flags for all n-grams, set for the given numbers."""
    flags = np.zeros(_GRAMS, bool)
    flags[grams] = True
    return flags


def gram_flags(text: str) -> np.ndarray:
    """Which n-grams of one to three letters a text holds; whatever stands between words is one more letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_codes()[points].astype(np.int32)
    flags = np.zeros(_GRAMS, bool)
    flags[codes] = True
    pairs = codes[:-1] * 64 + codes[1:]
    flags[pairs + 64] = True
    flags[pairs[:-1] * 64 + codes[2:] + 64 + 64 ** 2] = True
    flags[[0, 64, 64 + 64 ** 2]] = False
    return flags


class LanguageModel:
    """Landmarks and ridge weights; `predict` gives a label and a score from 0 to 1 for each text.

    Landmarks are the numbers of the n-grams that some texts of each language hold.  Then `moments` of all labelled texts, added
    up, give the weights.
    """

    def __init__(self, landmarks: dict[str, list[np.ndarray]]):
        self.languages = sorted(landmarks)
        if not self.languages:
            return
        held = np.stack([flags_of(grams) for language in self.languages for grams in landmarks[language]])
        self.grams = np.flatnonzero(held.any(axis=0))
        self.landmarks = held[:, self.grams].T.astype(np.float32)
        self.sizes = np.maximum(held.sum(axis=1), 1).astype(np.float32)
        values, vectors = np.linalg.eigh(self._kernel(list(held)).astype(np.float64))
        usable = values > 1e-6 * values.max()
        self.root = vectors[:, usable] / np.sqrt(values[usable])

    def moments(self, texts: list[str], labels: list[str], weights: dict[str, float]) -> np.ndarray:
        """Weighted sums over texts: products of their features with each other and with the target of each language."""
        rows = [(flags, label) for text, label in zip(texts, labels) if (flags := gram_flags(text)).any()]
        if not rows:
            return np.zeros((self.root.shape[1], self.root.shape[1] + len(self.languages)))
        features = self._kernel([flags for flags, _ in rows]) @ self.root
        target = np.where(np.array([label for _, label in rows])[:, None] == np.array(self.languages), 1.0, -1.0)
        return (features * np.array([weights[label] for _, label in rows])[:, None]).T @ np.hstack([features, target])

    def solve(self, moments: np.ndarray) -> None:
        """Set the ridge weights."""
        size = len(moments)
        self.weights = (self.root @ np.linalg.solve(moments[:, :size] + RIDGE * np.eye(size), moments[:, size:])).astype(np.float32)

    def _kernel(self, flags: list[np.ndarray]) -> np.ndarray:
        common = np.stack([x[self.grams] for x in flags]).astype(np.float32) @ self.landmarks
        return common / np.sqrt(np.maximum([np.count_nonzero(x) for x in flags], 1)[:, None] * self.sizes).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if self.languages:
            for start in range(0, len(texts), _BATCH):
                rows = [(i, flags) for i in range(start, min(start + _BATCH, len(texts)))
                        if texts[i] and (flags := gram_flags(texts[i])).any()]
                if rows:
                    margins = self._kernel([x for _, x in rows]) @ self.weights
                    for (i, _), best, top in zip(rows, margins.argmax(axis=1), margins.max(axis=1)):
                        labels[i], scores[i] = self.languages[best], min(max((float(top) + 1) / 2, 0.0), 1.0)
        return labels, scores


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _grams_of(texts: pa.Array) -> pa.Array:
    return pa.array([np.flatnonzero(gram_flags(x.as_py())).astype(np.int32) for x in texts], pa.list_(pa.int32()))


def _summed_moments(known: DataFrame, model: LanguageModel, weights: dict[str, float]) -> np.ndarray:
    """`LanguageModel.moments` over all rows of a text and a label column."""
    shared = known.sparkSession.sparkContext.broadcast((model, weights))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (own, weight_of), total = shared.value, None
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = own.moments(*(column.slice(start, _BATCH).to_pylist() for column in batch.columns), weight_of)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["feature", "sums"])

    def merge(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        return pa.table({"feature": pa.array([key[0].as_py()], pa.int32()), "sums": [np.sum(parts.column("sums").to_pylist(), axis=0)]})

    schema = "feature int, sums array<double>"
    return np.array([row["sums"] for row in known.mapInArrow(add_up, schema).groupBy("feature").applyInArrow(merge, schema).orderBy("feature").collect()])


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", landmarks: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Fit on all texts with a label; about `landmarks` random ones of each label are landmarks.

    Languages count alike, however many texts each has.  Only sums and the n-gram numbers of landmarks are gathered, so many or
    very long texts are no burden.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, label)
    counts = dict(known.groupBy(label).count().collect())
    if not counts:
        return LanguageModel({})
    shares = {name: min(1.0, 2 * landmarks / n) for name, n in counts.items()}  # twice as many, as some texts may have no letters
    drawn = known.sampleBy(label, shares, seed=17).select(F.col(label), _grams_of(text).alias("grams")).toArrow()
    found: dict[str, list[np.ndarray]] = {}
    for name, grams in zip(drawn.column(0).to_pylist(), drawn.column(1)):
        if len(grams):
            found.setdefault(name, []).append(grams.values.to_numpy())
    model = LanguageModel({name: grams[::max(len(grams) // landmarks, 1)][:landmarks] for name, grams in found.items()})
    if model.languages:
        model.solve(_summed_moments(known, model, {name: 1 / n for name, n in counts.items()}))
    return model


def _predictor(shared: Broadcast):
    @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def predict(texts: pa.Array) -> pa.Array:
        labels, scores = [], []
        for start in range(0, len(texts), _BATCH):
            found = shared.value.predict(texts.slice(start, _BATCH).to_pylist())
            labels += found[0]
            scores.append(found[1])
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                          names=["lang", "score"])

    return predict


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct `into` (it replaces a column of that name) with the language of each whole text and its score.

    The score is 0.5 where the best language's regression is undecided.  A text that is NULL or has no letter is
    `und` with score 0, and so is every text if the model saw no labelled text.
    """
    return docs.withColumn(into, _predictor(docs.sparkSession.sparkContext.broadcast(model))(F.col(text)))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, by checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = load_table(spark, root, "documents")
    found = identify_language(docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def lowest_scores(labelled: DataFrame, model: LanguageModel, text: str = "text", label: str = "lang", quantile: float = LOW_SCORES) -> dict[str, float]:
    """For each language, a low quantile of the scores of labelled texts that the model did not learn from."""
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, label)
    found = identify_language(known, model, text, "found").where(F.col("found.lang") == F.col(label))
    return dict(found.groupBy(label).agg(F.percentile_approx("found.score", quantile, 10_000)).collect())


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in a known language, all columns as they were; the labels in `lang` train the model.

    Rejected are texts without letters and those that score lower than nearly all labelled texts of the language they are most
    like.  A fifth of the texts is kept out of training to find these scores; a language without any there rejects nothing.
    """
    column = "__language"
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = fit_language_model(docs.where(~held_out))
    least = [F.lit(x) for pair in lowest_scores(docs.where(held_out), model).items() for x in pair]
    found = identify_language(docs, model, into=column).where(F.col(f"{column}.lang") != UNDETERMINED)
    if least:
        found = found.where(F.col(f"{column}.score") >= F.coalesce(F.element_at(F.create_map(*least), F.col(f"{column}.lang")), F.lit(0.0)))
    return found.drop(column)
