"""License notices in text, found by voting on diagonals.

Every run of two and of four words of a document is joined with the places where it stands in known notices.  Hits of one
notice that lie on the same diagonal (place in the document minus place in the notice) belong to one copy of it.  Inserted
or missing words move the rest of a copy to a neighbouring diagonal, so neighbours are merged.  A copy counts if enough of the
notice's words were hit; short phrases must stand there word by word.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.sqltext import ident
from skyledger.sources.tables import load_table


class Notice(NamedTuple):
    label: str
    text: str
    #: A phrase counts only where all of its words stand one after another.
    phrase: bool = False


PHRASES = [Notice("mit", "mit license", True), Notice("apache", "apache license", True),
           Notice("gpl", "general public license", True)]

#: Usual wording of license notices.
NOTICES = [
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("cc-by", "Licensed under CC BY 4.0"),
    Notice("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Notice("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
]

SHORT_RUN, LONG_RUN = 2, 4
#: Neighbouring diagonals of a notice at most this far apart are one copy.
SLACK_WORDS = 3
#: A notice is found if this share of its words was hit.
LEAST_SHARE = 0.8
#: Places of notices are sent to every executor only up to this many; beyond it they are shuffled.
BROADCAST_PLACES = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Each document emits this value once.  It meets an entry of its own, so that documents without any notice stay.
_PRESENT = 0


def words_of(text: Column) -> Column:
    """The words of a text; none if it is NULL."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _runs(words: str, length: int) -> Column:
    """A hash of the `length` words from each place on; places near the end give values that no notice has."""
    return F.transform(F.col(words), lambda word, i: F.xxhash64(F.lit(length), word, *[F.get(F.col(words), i + j) for j in range(1, length)]))


def notice_places(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Where each run of words stands in the notices: run, notice (its number), place, and what a copy must fulfil."""
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.phrase).alias("phrase"), F.lit(n.text).alias("text"))
                     for i, n in enumerate(notices)])
    known = spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text"))).withColumn("size", F.size("words"))
    # A notice of few words has no long runs.
    known = known.withColumn("length", F.when(F.col("phrase") | (F.col("size") < LONG_RUN), SHORT_RUN).otherwise(LONG_RUN))
    runs = F.when(F.col("length") == SHORT_RUN, _runs("words", SHORT_RUN)).otherwise(_runs("words", LONG_RUN))
    places = known.select("notice", "label", "phrase", "size", "length", F.posexplode(runs).alias("place", "run")).where("place + length <= size")
    present = spark.range(1).selectExpr("-1 AS notice", "CAST(NULL AS STRING) AS label", "false AS phrase", "0 AS size", "0 AS length", "0 AS place", f"{_PRESENT}L AS run")
    return places.union(present)


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = (*PHRASES, *NOTICES), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Copies of license notices in each document: id_column, n_words, found.

    `found` lists label, phrase (whether it is an exact phrase), start and stop (words from 0, end exclusive) and score (share
    of the notice's words that were hit), sorted.  It is empty for documents without notices, and for NULL or empty text.  One
    row is returned for each row of `docs`, also for repeated ones and those without an id; other columns are not looked at.
    Notices need at least two words.
    """
    short = [n.text for n in notices if len(n.text.split()) < SHORT_RUN]
    if short:
        raise ValueError(f"notices of fewer than {SHORT_RUN} words: {short}")
    places = notice_places(docs.sparkSession, notices)
    if sum(len(n.text) for n in notices) <= BROADCAST_PLACES:  # a word has at least one character
        places = F.broadcast(places)
    rows = docs.select(F.expr(ident(id_column)).alias("id"), F.monotonically_increasing_id().alias("row"), words_of(F.expr(ident(text))).alias("words"))
    # The words themselves must not travel with each of their runs.  No list is empty; with a plain posexplode Spark would
    # still test that, and hash all runs a second time to do so.
    rows = rows.select("id", "row", F.size("words").alias("n_words"), F.concat(
        F.array(F.lit(_PRESENT).cast("long")), _runs("words", SHORT_RUN), _runs("words", LONG_RUN)).alias("runs"))
    hits = rows.select("id", "row", "n_words", F.posexplode_outer("runs").alias("i", "run")).join(places, "run").withColumn("at", F.expr("try_mod(i - 1, n_words)"))

    document, copy = ["row", "id", "n_words"], ["notice", "label", "phrase", "size"]
    votes = hits.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(*document, *copy, "length", "diagonal").agg(F.collect_set("place").alias("places"))
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(SLACK_WORDS)
    groups = votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.coalesce(F.sum("apart").over(along), F.lit(0)))
    covered = F.transform("places", lambda p: F.sequence(p, p + F.col("length") - 1))
    merged = groups.groupBy(*document, *copy, "copy").agg(
        F.size(F.array_distinct(F.flatten(F.flatten(F.collect_list(F.when(F.col("notice") >= 0, covered)))))).alias("hit"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"), F.max(F.col("diagonal") + F.array_max("places") + F.col("length")).alias("stop"))
    score = F.col("hit") / F.col("size")
    right = (F.col("notice") >= 0) & (score >= F.when(F.col("phrase"), 1.0).otherwise(LEAST_SHARE))
    finding = F.when(right, F.struct("label", "phrase", "start", "stop", score.alias("score")))
    return merged.groupBy(*document).agg(F.array_sort(F.collect_list(finding)).alias("found")).select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), "found")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document: how many exact phrases, where the first and last begin, and all labels."""
    found = find_licenses(load_table(spark, root, "documents"))
    phrases = F.filter("found", lambda f: f["phrase"])

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")

    starts = F.transform(phrases, lambda f: f["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"))
