"""Find credentials in text and remove false findings with a random forest.

Every long run of letters, digits and key characters is a finding, and so is every value assigned to a credential's name.
The forest judges it by its length, how often it changes between kinds of characters, how much of it is made of words that are
common in the corpus, where the text comes from, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import discard, stored
from skyledger.sources.tables import load_table

VALUE = r"[A-Za-z0-9+/_-]{16,}"
CREDENTIAL = r"(?i)token|secret|passw|api.?key|access.?key|auth|credential"
#: A credential's name, what assigns to it, and the value: all between quotes, or else up to the next space.
ASSIGNED = rf"((?:{CREDENTIAL})[\w.-]*+[\"'\]]*+\s*+(?::=|=>|[:=])\s*+)(\"[^\"\n]++\"|'[^'\n]++'|[^\s\"']\S*+)"
_MARK = "\x01"
HARMLESS = r"(?i)sha[0-9]*|md5|commit|checksum|digest|uuid|example|placeholder"
#: A word is in the dictionary if it stands by itself in this share of all texts, and in two at least.
DICTIONARY_SHARE = 1e-4
#: What a value is cut into to look it up.
PIECE = "[A-Z]?[a-z]{2,}|[A-Z]{3,}"
FEATURES = ("length", "changes", "digits", "capitals", "known", "test_path", "credential_beside", "harmless_beside", "assigned")
#: The forest is trained on about so many random findings of each label.
FINDINGS_PER_LABEL = 2_000


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every finding: id_column, word (its number in the text), value, before, beside, path.

    `before` is what stands before the value in its own word, `beside` the two words before it and the one after.  An assigned
    value that is one long run is found once.  NULL and empty texts have no findings; repeated rows are searched one by one.
    """
    return _long_runs(docs, id_column, text, path).union(_assigned_values(docs, id_column, text, path))


def _beside(words: Column, first: Column, last: Column) -> Column:
    return F.concat_ws(" ", F.get(words, first - 2), F.get(words, first - 1), F.get(words, last + 1))


def _long_runs(docs: DataFrame, id_column: str, text: str, path: str) -> DataFrame:
    words = F.split(F.col(text), r"\s+")
    rows = docs.where(F.col(text).rlike(VALUE)).select(F.col(id_column).alias("id"), F.col(path).cast("string").alias("path"), words.alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(VALUE))
    found = rows.select("id", "path", "words", F.explode(places).alias("word")).select(
        "id", "path", "word", F.get("words", F.col("word")).alias("own"), _beside(F.col("words"), F.col("word"), F.col("word")).alias("beside"))
    values = found.select("id", "path", "word", "beside", "own", F.explode(F.regexp_extract_all("own", F.lit(VALUE), F.lit(0))).alias("value"))
    return values.select(F.col("id").alias(id_column), "word", "value", F.split_part("own", F.col("value"), F.lit(1)).alias("before"),
                         "beside", "path")


def _assigned_values(docs: DataFrame, id_column: str, text: str, path: str) -> DataFrame:
    """Values are marked in the text, so that the words with marks, in order, are those where the values begin."""
    plain = F.translate(F.col(text), _MARK, "\x02")
    rows = docs.where(F.col(text).rlike(ASSIGNED)).select(
        F.col(id_column).alias("id"), F.col(path).cast("string").alias("path"), F.regexp_extract_all(plain, F.lit(ASSIGNED), F.lit(2)).alias("values"),
        F.split(F.regexp_replace(plain, ASSIGNED, f"$1{_MARK}$2"), r"\s+").alias("words"))
    marked = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.contains(F.get("words", i), F.lit(_MARK)))
    places = F.flatten(F.transform(marked, lambda i: F.transform(
        F.sequence(F.lit(1), F.regexp_count(F.get("words", i), F.lit(_MARK))), lambda k: F.struct(i.alias("word"), k.alias("number")))))
    found = rows.select("id", "path", "words", F.explode(F.arrays_zip(places.alias("place"), F.col("values").alias("value"))).alias("found")).select(
        "id", "path", "words", F.col("found.place.word").alias("word"), F.col("found.place.number").alias("number"), F.col("found.value").alias("quoted"))
    quote = F.when(F.col("quoted").rlike("^[\"']"), F.substring("quoted", 1, 1)).otherwise(F.lit(""))
    last = F.col("word") + F.regexp_count("quoted", F.lit(r"\s+"))
    return found.select(
        F.col("id").alias(id_column), "word", F.regexp_replace("quoted", "^([\"'])(.*)\\1$", "$2").alias("value"),
        F.concat(F.translate(F.call_function("substring_index", F.get("words", F.col("word")), F.lit(_MARK), F.col("number")), _MARK, ""), quote).alias("before"),
        F.translate(_beside(F.col("words"), F.col("word"), last), _MARK, "").alias("beside"), "path").where(~F.col("value").rlike(f"^{VALUE}$"))


def common_words(docs: DataFrame, text: str = "text", share: float = DICTIONARY_SHARE) -> DataFrame:
    """The dictionary: words of 3 to 15 plain letters that stand by themselves in many texts, in lower case (column piece)."""
    own = F.filter(F.split(F.lower(F.col(text)), r"[\s.,;:!?()\"']+"), lambda word: word.rlike("^[a-z]{3,15}$"))
    counts = docs.select(F.explode(F.array_distinct(own)).alias("piece")).groupBy("piece").count()
    return counts.where(F.col("count") >= max(2, share * docs.count())).select("piece")


def add_coverage(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `known`, the share of each value that is made of words of the dictionary."""
    pieces = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all("value", F.lit(PIECE), F.lit(0))).alias("piece"))
    letters = pieces.withColumn("piece", F.lower("piece")).join(dictionary, "piece").groupBy("value").agg(F.sum(F.length("piece")).alias("letters"))
    return findings.join(letters, "value", "left").select(*findings.columns, (F.coalesce("letters", F.lit(0)) / F.length("value")).alias("known"))


def add_features(findings: DataFrame) -> DataFrame:
    """The numbers that the forest sees.  Findings that were not looked up in a dictionary count as unknown words."""
    size = F.length("value")
    around = F.concat_ws(" ", "before", "beside")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    return findings.withColumns({
        "length": size.cast("double"),
        "changes": F.regexp_count("value", F.lit("(?<=[0-9])[^0-9]|(?<=[^0-9])[0-9]|(?<=[a-z])[A-Z]")) / size,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / size, "capitals": F.regexp_count("value", F.lit("[A-Z]")) / size,
        "known": F.col("known") if "known" in findings.columns else F.lit(0.0), "test_path": flag(F.col("path").rlike("(?i)test|example|sample|doc")),
        "credential_beside": flag(around.rlike(CREDENTIAL)), "harmless_beside": flag(around.rlike(HARMLESS)),
        "assigned": flag(F.concat_ws(" ", "beside", "before").rlike("[=:]"))})


def label_by_rule() -> Column:
    """Labels for findings that nobody has reviewed: 1 for values assigned to a credential's name and for access key ids."""
    named = F.concat_ws(" ", "beside", "before").rlike(r"(?i)(token|secret|passw\w*|key)[\"']?\s*[=:]")
    return (F.col("value").rlike("^AKIA[A-Z0-9]{16}$") | (named & F.col("value").rlike("[0-9]"))).cast("double")


def judge_findings(findings: DataFrame, labelled: DataFrame, per_label: int = FINDINGS_PER_LABEL) -> DataFrame:
    """Add `probability` that a finding is a secret, and `is_secret`.

    `labelled` has the columns of findings and `label` (1 secret, 0 not).  Each labelled finding is also shown without its
    surroundings, so that the forest learns to judge the value alone.  If only one label occurs, all findings get it.
    """
    featured = add_features(findings)
    counts = {row[0]: row[1] for row in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        known = F.lit(next(iter(counts), None)).cast("double")
        return featured.withColumn("probability", known).withColumn("is_secret", known > 0.5)
    train = add_features(labelled.sampleBy("label", {k: min(1.0, per_label / n) for k, n in counts.items()}, seed=29))
    bare = train.withColumns({name: F.lit(0.0) for name in ("credential_beside", "harmless_beside", "assigned", "test_path")})
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=31).fit(assemble.transform(train.union(bare)).select("label", "features"))
    judged = forest.transform(assemble.transform(featured)).withColumn("probability", vector_to_array("probability")[1])
    return judged.withColumn("is_secret", F.col("probability") > 0.5).drop("features", "rawPrediction", "prediction")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every finding in every document with the forest's judgement; values are given as digests."""
    docs = load_table(spark, root, "documents")
    candidates = stored(find_candidates(docs), "candidates")
    findings = stored(add_coverage(candidates, common_words(docs)), "findings")
    discard(candidates)
    judged = judge_findings(findings, findings.withColumn("label", label_by_rule()))
    return judged.select("doc_id", "word", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")
