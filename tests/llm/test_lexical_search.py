"""Ranked lexical search against a plain scorer of all documents for all queries."""

from __future__ import annotations

import math
import re
from collections import Counter

from tests.llm.corpus import documents, odd_documents, prose
from timberflow.llm import lexical_search
from timberflow.llm.lexical_search import query_blocks, search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(docs, items, k):
    """All results by the definition of the score, in plain Python."""
    counts = [(r.doc_id, Counter(TERMS.findall((r.text or "").translate(LOWER)))) for r in docs.collect() if r.doc_id is not None]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items.items():
        scores = []
        for doc_id, c in counts:
            size = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                        for t in set(TERMS.findall(text.translate(LOWER))) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranking_equals_that_of_scoring_everything(spark, monkeypatch):
    # Few coordinates and short batches make bounds loose and thresholds matter.
    monkeypatch.setattr(lexical_search, "SKETCH", 7)
    docs = documents(spark, [prose(i, 3 + i % 40) for i in range(300)] + [prose(5, 8)] * 30, first_id=100).unionAll(odd_documents(spark))
    texts = {1: prose(5, 8).upper(), 2: "river harbour xyz", 3: "漢 é 😀!", 4: "the the THE", 9: "?!"}
    items = spark.createDataFrame([*texts.items(), (5, None), (None, "river"), (2, "river harbour xyz")], "item_id long, text string")
    assert sorted(map(tuple, search(spark, docs, items, 10).collect())) == ranked(docs, texts, 10)


def test_queries_in_several_blocks_find_the_same(spark, monkeypatch):
    docs = documents(spark, [prose(i, 20) for i in range(50)])
    items = documents(spark, [prose(i, 9) for i in range(100, 106)]).selectExpr("doc_id item_id", "text", "words score")
    whole = sorted(search(spark, docs, items, 5).collect())
    monkeypatch.setattr(query_blocks, "__defaults__", (12,))
    assert len(list(query_blocks(items))) > 2
    assert sorted(search(spark, docs, items, 5).collect()) == whole


def test_empty_tables(spark):
    docs = documents(spark, ["river stone"])
    items = docs.selectExpr("doc_id item_id", "text")
    assert search(spark, docs, items.limit(0)).count() == search(spark, docs.limit(0), items).count() == 0
