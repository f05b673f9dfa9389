"""BPE, token totals and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_documents, prose
from timberflow.llm import bpe, packing, rollups
from timberflow.llm.bpe import TextDecoder, default_vocabulary, encode_decode, load_encoder, token_digests

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def library():
    return {name: Tokenizer.from_file(default_vocabulary(name)) for name in (BYTES, WORDS)}


def encoded(text: str) -> list[int]:
    return [i for ids in load_encoder(default_vocabulary(BYTES)).encode(text) for i in ids]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abet he'sn't  \n\t19.,é漢😀　<|>")), max_size=80))
def test_ids_equal_those_of_the_library(text):
    tokenizer = Tokenizer.from_file(default_vocabulary(BYTES))
    assert encoded(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_pieces_are_stable_before_the_lookahead(library):
    rng = random.Random(5)
    text = "".join(rng.choice("etaoinshr") for _ in range(20_000)) + "<|endoftext|>" + " " * 9000 + "x"
    assert encoded(text) == library[BYTES].encode(text, add_special_tokens=False).ids


def test_parts_of_any_size_give_the_ids_of_the_whole_text(library, monkeypatch):
    # Made-up texts with and without places to cut, and pieces longer than a part.
    monkeypatch.setattr(bpe, "PART", 64)
    monkeypatch.setattr(bpe.parts, "__defaults__", (64,))
    rng = random.Random(8)
    pool = [*"  \n\t\u3000\x85ab'!9漢", "\n\n", "the", " of", "er" * 40, " " * 90, "<|endoftext|>"]
    for text in ("".join(rng.choices(pool, k=rng.randint(1, 120))) for _ in range(1500)):
        assert encoded(text) == library[BYTES].encode(text, add_special_tokens=False).ids, text


def test_decoder_waits_for_whole_characters():
    decoder = TextDecoder()
    parts = [decoder.feed(bytes([b])) for b in "é漢😀".encode()]
    assert "".join(parts) == "é漢😀" and "�" not in parts
    assert decoder.feed(b"\xe6\xbc") + decoder.feed(b"", True) == "�"


def test_every_row_is_encoded_and_decoded(spark, library):
    docs = odd_documents(spark)
    got = encode_decode(docs, default_vocabulary(BYTES)).collect()
    assert sorted(r.decoded for r in got) == sorted(r.text or "" for r in docs.collect())
    assert all(r.n_tokens == len(library[BYTES].encode(r.decoded, add_special_tokens=False).ids) for r in got)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = token_digests(docs, default_vocabulary(BYTES)).collect()
    assert sorted(tuple(r)[1:] for r in digests) == sorted((r.n_tokens, digest(r.ids), digest(r.decoded)) for r in got)
    assert encode_decode(docs.limit(0), default_vocabulary(BYTES)).count() == 0


def test_packed_pieces_hold_every_token_once(spark, library):
    docs = documents(spark, [prose(i, 10 * i) for i in range(60)] + [None, "", prose(99, 9000)])
    rows = packing.pack_documents(docs, default_vocabulary(WORDS), 512).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    assert packing.pack_documents(docs.limit(0), default_vocabulary(WORDS)).count() == 0
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = library[WORDS].encode(texts[doc_id], add_special_tokens=False).ids + [packing.END]
        assert b"".join(r.ids for r in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= 512 and total & (total - 1) == 0


def test_most_documents_stay_whole():
    rng = random.Random(9)
    packer = packing.Packer(4096, iter(range(10**6)))
    sizes = [int(min(rng.lognormvariate(6, 1), 9000)) + 1 for _ in range(3000)]
    rows = [r for i, n in enumerate(sizes) for r in packer.add(i, bytes(4 * n))] + list(packer.finish())
    pieces, lengths = defaultdict(int), defaultdict(int)
    for doc_id, _, length, _, _, sequence, _ in rows:
        pieces[doc_id] += 1
        lengths[sequence] += length
    assert sum(lengths.values()) == sum(sizes)
    assert sum(n != 4096 for n in lengths.values()) <= 12
    assert sum(pieces[i] == 1 for i, n in enumerate(sizes) if n <= 4096) > 0.8 * len(sizes)


def test_batches_count_once_and_revisions_replace(spark, tmp_path):
    vocabulary, store = default_vocabulary(BYTES), str(tmp_path / "totals")
    old = rollups.count_tokens(documents(spark, [prose(1, 50), prose(2, 60), None]), vocabulary, "v1").cache()
    new = rollups.count_tokens(documents(spark, [prose(3, 70)]), vocabulary, "v1").cache()
    assert rollups.totals(spark, store).count() == 0
    assert rollups.commit(spark, store, "load/1", rollups.changes(inserted=old))
    assert not rollups.commit(spark, store, "load/1", rollups.changes(inserted=old))
    assert rollups.commit(spark, store, "fix", rollups.changes(inserted=new, deleted=old.where("doc_id = 0")))
    assert rollups.commit(spark, store, "gone", rollups.changes(deleted=old.where("doc_id = 1")))
    (tmp_path / "totals" / "stopped" / "attempt").mkdir(parents=True)
    got = {r.source: (r.documents, r.tokens) for r in rollups.totals(spark, store).collect()}
    assert got == {"src0": (1, new.first().tokens), "src2": (1, 0)}


def test_word_pieces_give_the_ids_of_the_whole_text(library):
    # Made-up strings of all Latin-1 characters, endings after apostrophes and other scripts.
    rng = random.Random(7)
    latin = [chr(i) for i in range(256)]
    others = [*"İıΣσς’漢\u3000\u0301😀", "'s", "'LL", "n't", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=40)) for letters in (latin, latin + 5 * others, "'strevmld  .,S9") for _ in range(2000)]
    want = library[WORDS].encode_batch(texts, add_special_tokens=False)
    for text, got, whole in zip(texts, packing.load_words(default_vocabulary(WORDS)).encode(texts), want):
        assert list(memoryview(got).cast("I")) == whole.ids, text
