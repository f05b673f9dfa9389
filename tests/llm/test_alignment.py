"""Tokenizer alignment against both libraries on whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_documents, prose
from timberflow.llm.alignment import SHIFT, align, link_counts, load_aligner, shared_ends, with_support
from timberflow.llm.bpe import byte_letters, default_vocabulary

FILES = [default_vocabulary(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@settings(max_examples=300, deadline=None)
@given(*[st.sets(st.integers(0, 300), max_size=80).map(sorted)] * 2)
def test_galloping_finds_all_shared_values(first, second):
    i, j = shared_ends(first, second)
    assert [first[k] for k in i] == [second[k] for k in j] == sorted(set(first) & set(second))


@pytest.fixture(scope="module")
def plain():
    """Groups and links of a text from the libraries' tokens of the whole text."""
    a, b, letters = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_letters()
    a.encode_special_tokens = True

    def aligned(text):
        if not text:
            return "", [], 0, 0
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            return "", [], 0, 0
        ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
        groups, links, last = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, own[x:y])) for own, x, y in zip(ids, last, to)))
            links.append(ids[0][to[0] - 1] << SHIFT | ids[1][to[1] - 1])
            last = to
        return ";".join(groups), links, len(ids[0]), len(ids[1])

    return aligned


def test_groups_equal_those_of_whole_texts(plain):
    rng = random.Random(6)
    pool = [*"  \n\t\r\x0b\x1c\x85\xa0　 abé漢😀.,19▁\x00", "the", "'s", "</s>", "<|endoftext|>", "<0x41>", "    ", "\r\n", "ing"]
    for text in ("".join(rng.choices(pool, k=rng.randint(0, 25))) for _ in range(3000)):
        groups, links, *counts = load_aligner(*FILES).align(text)
        assert (groups, links.tolist(), *counts) == plain(text), text


def test_corpus_counts_of_links(spark, plain):
    docs = odd_documents(spark).unionAll(documents(spark, [prose(i, 60) for i in range(20)] + ["a▁b"], first_id=20))
    aligned = align(docs, *FILES).cache()
    links = {r.doc_id: plain(r.text)[1] for r in docs.where("doc_id is not null").collect()}
    every = [link for r in docs.collect() for link in plain(r.text)[1]]
    counts, best = Counter(every), Counter()
    for link, n in counts.items():
        best[link % 2**SHIFT] = max(best[link % 2**SHIFT], n)
    rows = with_support(aligned, link_counts(aligned)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            own = links[r.doc_id]
            assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x % 2**SHIFT] for x in own), sum(counts[x] for x in own))
    digests = align(docs, *FILES, digest=True)
    assert sorted(r.groups for r in digests.collect()) == sorted(r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for r in aligned.collect())
    nothing = align(docs.limit(0), *FILES)
    assert with_support(nothing, link_counts(nothing)).count() == 0
