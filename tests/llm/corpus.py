"""Small corpora that the tests build; all texts, names and numbers in them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
WORDS = "the and of river stone valley market harbour timber to in forest paper letter window a is it table garden".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.choice(["", "", "er", "ing", "s"])) for _ in range(n))


def documents(spark, texts, first_id: int = 0):
    """One row for each text, with an extra column whose name a job might use for itself."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark):
    """Null and empty texts, a null id, a repeated row and a long text."""
    docs = documents(spark, [None, "", "  \n", prose(1, 80), prose(2, 5000), "é漢 😀 \x1c odd"])
    again = docs.where("doc_id = 3")
    return docs.unionAll(again).unionAll(again.selectExpr("cast(null as long)", *docs.columns[1:]).toDF(*docs.columns))
