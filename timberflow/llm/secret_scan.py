"""Secrets in texts: known forms by pattern, and unknown ones by their entropy.

Keys and tokens are drawn at random, so their characters are spread more evenly than those
of words. Long strings of one character class are read with a sliding window whose Shannon
entropy is kept up to date by the counts of the two characters that change at each step.
Strings with a window above their class's threshold are reported, unless an allow-list
knows their form as harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.llm.bpe import slices

#: Known forms: pattern, the group that counts and its least length. Failing matches are not tried again.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    # A shorter run can hold no match, so the search need not stop at each.
    "hex": (re.compile("[0-9a-f]{24,}+"), 0, 24),
}
#: Kinds in the order in which spans with the same start are listed.
KINDS = (*FORMS, "entropy")
#: Characters in the sliding window, and the shortest string that can be a secret.
WINDOW = 20
#: Runs of characters that secrets are written in. A run is only tried from its start.
CANDIDATE = re.compile(f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{WINDOW},}}+={{0,2}}")
#: Character classes from narrow to wide, each with the bits a character that random strings of
#: the class reach (a window of 20 holds 4.32 at most). Numbers are never taken for secrets.
CLASSES = (
    (re.compile("[0-9]*"), None),
    (re.compile("[0-9a-fA-F]*"), 3.0),
    (re.compile("[A-Z2-7]*|[a-z2-7]*"), 3.7),
    (re.compile("[A-Za-z0-9+/_-]*=*"), 3.8),
)
#: Forms of long strings that are no secrets: words, with numbers at their ends, joined by signs or
#: capitals; random ids written as such; and alphabets or names that stand in for a secret.
HARMLESS = (
    r"(?:[A-Z]*+[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,8}+(?![A-Za-z0-9])|(?<![A-Za-z0-9])[A-Za-z]|[-_/+=])++",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i:.*(?:abcdefgh|12345678|example|x{6}).*)",
)
_TERM = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def top_entropy(string: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits a character, of all windows of a string.

    The entropy of a window is log2(w) - sum(n * log2(n)) / w over its character counts n,
    so a step changes two terms of the sum. Strings shorter than the window have none (0).
    """
    if len(string) < window:
        return 0.0
    term = _TERM if window == WINDOW else [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, least = 0.0, float("inf")
    for i, new in enumerate(string):
        n = counts.get(new, 0)
        total += term[n + 1] - term[n]
        counts[new] = n + 1
        if i >= window - 1:
            least = min(least, total)
            old = string[i - window + 1]
            n = counts[old]
            total += term[n - 1] - term[n]
            counts[old] = n - 1
    return log2(window) - least / window


def is_random(string: str, allowed: re.Pattern) -> bool:
    """Whether the string's entropy gives it away as random and the allow-list doesn't know it."""
    limit = next(limit for form, limit in CLASSES if form.fullmatch(string))
    return limit is not None and not allowed.fullmatch(string) and top_entropy(string) >= limit


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans of a text, in order, in code points, ends exclusive."""
    found = []
    for kind, (form, group, least) in enumerate(FORMS.values()):
        found += [(m.start(), kind, m.end()) for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    found += [(m.start(), len(FORMS), m.end()) for m in CANDIDATE.finditer(text) if is_random(m.group(), allowed)]
    return sorted(found)


def scan(docs: DataFrame, harmless: Iterable[str] = HARMLESS) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) of the secrets in each row's text.

    ``harmless`` are patterns of whole strings that are never taken for random. Spans of
    different kinds may overlap; those of one kind don't. Null and empty texts have none.
    """
    allowed = re.compile("|".join(f"(?:{p})" for p in harmless) or "(?!)")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text or "", allowed)]
                     for text in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s.kind == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans."""
    known = F.filter("spans", lambda s: s.kind != "entropy")
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *(F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
