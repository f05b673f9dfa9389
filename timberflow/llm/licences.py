"""Licence notices in texts, found through a positional index of their rare words.

Each notice is a short word sequence with a mandatory key phrase. The corpus gives every
notice word its inverse document frequency; the rarest word of each key phrase is its
index entry. A text is looked up by the rare words it has: each occurrence fixes where
the notice would start, the words at the same relative positions are intersected with the
notice, and the key phrase must stand there word by word. Only DataFrame expressions run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words and the key phrase that must be there."""

    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    base: bool = False

    @property
    def key_at(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)


def notice(label: str, words: str, key: str, base: bool = False) -> Notice:
    return Notice(label, tuple(words.split()), tuple(key.split()), base)


#: Usual wordings of common licences.
NOTICES = (
    notice("mit", "released under the mit license", "under the mit license", True),
    notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2", True),
    notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", True),
    notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    notice("lgpl", "under the gnu lesser general public license version", "gnu lesser general public license"),
    notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    notice("bsd", "redistribution and use in source and binary forms with or without modification", "use in source and binary forms"),
    notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    notice("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
)


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``words``: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return docs.withColumn("words", F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), ""))


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every notice word over ``docs`` (one count a word reaches the driver)."""
    vocabulary = sorted({w for n in notices for w in n.words})
    present = docs.select(F.explode(F.array_append(
        F.array_intersect("words", F.array(*map(F.lit, vocabulary))), F.lit(""))).alias("word"))
    counts = {r.word: r["count"] for r in present.groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _phrase_at(start: Column, phrase: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.coalesce(F.get("words", start + i) == w, F.lit(False)) for i, w in enumerate(phrase)))


def _places(number: int, n: Notice, rarest: int, rarity: dict[str, float]) -> Column:
    """The verified places of one notice, from the positions of the rare words."""
    total = sum(rarity[w] for w in n.words)

    def place(start: Column) -> Column:
        first = start - n.key_at
        weight = sum((F.when(F.get("words", first + i) == w, rarity[w]).otherwise(0.0)
                      for i, w in enumerate(n.words)), F.lit(0.0))
        return F.struct(F.lit(number).alias("notice"), start.alias("start"), F.least(weight / total, F.lit(1.0)).alias("score"))

    starts = F.transform("positions", lambda p: p - rarest)
    return F.transform(F.filter(starts, lambda s: (s >= 0) & _phrase_at(s, n.key)), place)


def find_notices(docs: DataFrame, rarity: dict[str, float], notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Adds ``places``: array of (notice, start, score), one for each verified key phrase.

    ``start`` is the word index of the key phrase, ``score`` the share of the notice's
    rarity weight found at the right relative positions. Texts without licence words
    have an empty array.
    """
    rarest = [max(range(len(n.key)), key=lambda i, n=n: (rarity[n.key[i]], -i)) for n in notices]
    anchors = F.array(*map(F.lit, sorted({n.key[r] for n, r in zip(notices, rarest)})))
    positions = F.when(
        F.arrays_overlap("words", anchors),
        F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(anchors, F.get("words", i))),
    ).otherwise(F.array().cast("array<int>"))
    found = [_places(k, n, r, rarity) for k, (n, r) in enumerate(zip(notices, rarest))]
    empty = F.array().cast("array<struct<notice:int,start:int,score:double>>")
    placed = docs.withColumn("positions", positions)
    return placed.withColumn("places", F.when(F.size("positions") > 0, F.concat(*found)).otherwise(empty)).drop("positions")


def licence_report(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text).

    Base columns count the key phrases of the notices marked ``base``; ``labels`` and
    ``score`` cover all notices. Null and empty texts have no words and no labels.
    Repeated rows and ids are reported row by row.
    """
    words = with_words(docs)
    found = find_notices(words, word_rarity(words, notices), notices)
    names = F.array(*(F.lit(n.label) for n in notices))
    is_base = F.array(*(F.lit(n.base) for n in notices))
    sizes = F.array(*(F.lit(len(n.key)) for n in notices))
    labelled = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "places",
        F.filter("places", lambda p: F.get(is_base, p.notice)).alias("base"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p.notice)))), ",")
    return labelled.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda p: p.start)).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda p: p.start)).cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.score)), F.lit(0.0)).alias("score"),
        F.transform("places", lambda p: F.struct(F.get(names, p.notice).alias("label"), p.start.alias("start"),
                                                 (p.start + F.get(sizes, p.notice)).alias("end"))).alias("phrases"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence report of every document."""
    return licence_report(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
