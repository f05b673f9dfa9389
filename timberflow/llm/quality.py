"""Document quality by weak supervision: rules vote or abstain, EM weighs their votes.

Every rule looks at one trait of a text and votes good (1), bad (-1) or abstains (0).
Expectation-maximisation over the counts of vote patterns estimates how each rule votes
on good and on bad documents; the posterior probability that a document is good then
replaces a filter that every rule must pass. Everything runs as DataFrame expressions;
the driver only sees one count for each vote pattern (at most 3 ** number of rules).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.storage import job_dir

SPACES = r"[ \t-\r]+"
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the and of to in a is it that for on was with as be by are this not "
    "der die das und ist von zu den mit nicht sich des auf ein "
    "le la les de des et un une est que qui dans pour en au "
    "el los las y del que en una por con para se su no"
).split()


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""

    name: str
    good: Column
    bad: Column


def text_traits(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules use.

    Words are runs of non-white-space. A null or empty text has zero in every count.
    Windows of three words are compared by 64-bit hashes within one document.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(*keep, whole.alias("__text"),
                        F.array_remove(F.split(whole, SPACES), "").alias("__words"))
    lines = F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    grams = F.when(
        F.size("__words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("__words") - 3),
            lambda i: F.xxhash64(F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    function_words = F.array(*map(F.lit, dict.fromkeys(FUNCTION_WORDS)))
    counted = split.select(
        *keep,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        _matches("__text", "[#*$%&|<>]").alias("n_symbols"),
        _matches("__text", "[A-ZÀ-ÖØ-Þ]").alias("n_upper"),
        F.size(F.array_intersect("__words", function_words)).cast("long").alias("n_function_words"),
        F.size(F.array_distinct("__words")).cast("long").alias("n_distinct_words"),
        lines.alias("__lines"),
        grams.alias("__grams"),
    )
    # Equal windows meet when the windows are sorted by hash.
    sortable = F.when(
        F.size(F.array_distinct("__grams")) < F.size("__grams"),
        F.sort_array(F.transform("__grams", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    found = counted.select(
        *[c for c in counted.columns if not c.startswith("__")],
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        sortable.alias("__sorted"),
    )
    repeated = F.sort_array(F.transform(
        F.filter("__sorted", lambda g, k: (g.h == F.get("__sorted", k - 1).h)
                 | F.coalesce(g.h == F.get("__sorted", k + 1).h, F.lit(False))),
        lambda g: g.i,
    ))
    # A repeated window covers three words, less what the next one covers too.
    placed = found.withColumn("__at", repeated)
    covered = F.aggregate(
        F.transform("__at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("__at", k + 1) - i, F.lit(3)))),
        F.lit(0), lambda total, n: total + n,
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__at", "__sorted")


def _matches(text: str, characters: str) -> Column:
    """How many characters of ``text`` belong to the character class."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))).cast("long")


def default_rules() -> list[Rule]:
    """The rules on the counts of ``text_traits``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    symbols = F.col("n_symbols") / words
    repeats = F.col("n_repeat_words") / words
    upper = F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))
    length = F.col("word_chars") / words
    lines = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    variety = F.col("n_distinct_words") / words
    enough = F.col("n_words") >= 20
    return [
        Rule("few_symbols", symbols < 0.05, symbols > 0.2),
        Rule("few_repeats", enough & (repeats < 0.25), repeats > 0.5),
        Rule("mixed_case", upper < 0.15, upper > 0.4),
        Rule("word_length", length.between(3, 9), (length < 2) | (length > 14)),
        Rule("few_repeated_lines", (F.col("n_lines") >= 2) & (lines < 0.1), lines > 0.5),
        Rule("function_words", F.col("n_function_words") >= 8, enough & (F.col("n_function_words") < 2)),
        Rule("word_variety", enough & (variety > 0.3), enough & (variety < 0.1)),
    ]


def votes(traits: DataFrame, rules: list[Rule]) -> DataFrame:
    """``traits`` with one column ``vote_<rule>`` of -1, 0 or 1 for each rule."""
    return traits.withColumns({
        f"vote_{r.name}": F.when(r.bad, -1).when(r.good, 1).otherwise(0) for r in rules
    })


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of good and each rule's log-odds by vote, by EM over (votes, count).

    Rules seldom vote bad on good text, while each kind of bad text trips only a few
    of them. So it starts from documents being good unless rules vote bad, and stops
    when the posterior settles. Pseudo-counts keep every vote possible in either class.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    prior, weights = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(n_rules)]
    good = [(0.95, 0.2)[-1 in p] / (1 + p.count(-1)) for p, _ in patterns]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        mass = sum(g * n for g, (_, n) in zip(good, patterns))
        prior = math.log((mass + 2) / (total - mass + 1))
        for j in range(n_rules):
            # A rule's bad vote always speaks against a document and its good vote for it.
            share = {v: (sum(g * n for g, (p, n) in zip(good, patterns) if p[j] == v) + 1,
                         sum((1 - g) * n for g, (p, n) in zip(good, patterns) if p[j] == v) + 1) for v in (-1, 0, 1)}
            odds = {v: math.log(a / (mass + 3)) - math.log(b / (total - mass + 3)) for v, (a, b) in share.items()}
            weights[j] = {-1: min(odds[-1], 0.0), 0: odds[0], 1: max(odds[1], 0.0)}
        last, good = good, [
            1 / (1 + math.exp(-max(-700.0, min(700.0, prior + sum(w[v] for w, v in zip(weights, p)))))) for p, _ in patterns]
        if max((abs(a - b) for a, b in zip(good, last)), default=0) < 1e-6:
            break
    return prior, weights


def judged(traits: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """``traits`` (with votes) with ``quality``, ``base_failed`` and ``kept``, fitted on all votes."""
    names = [f"vote_{r.name}" for r in rules]
    patterns = [(tuple(r[:-1]), r[-1]) for r in traits.groupBy(*names).count().collect()]
    prior, weights = fit_votes(patterns)
    score = F.lit(prior)
    for name, w in zip(names, weights):
        score = score + F.when(F.col(name) == -1, w[-1]).when(F.col(name) == 1, w[1]).otherwise(w[0])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = traits.withColumn("quality", 1 / (1 + F.exp(-score))).withColumn("base_failed", failed)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def quality_verdicts(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts, votes, ``quality`` (posterior of good) and the two verdicts for each row.

    ``base_failed`` marks texts under 50 words and texts of which more than half the
    words lie in repeated three-word windows. ``kept`` is false for these, else true
    where the posterior reaches one half. Null and empty texts fail. All columns
    but the text stay; repeated rows are judged alike.
    """
    rules = default_rules()
    folder = job_dir(spark, "text-traits")
    votes(text_traits(docs, text), rules).write.parquet(folder)
    traits = spark.read.parquet(folder)
    return judged(traits, rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(spark, docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is rejected; all columns stay.

    Rows are written once with their votes, so no text is shuffled or judged twice.
    """
    rules = default_rules()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    folder = job_dir(spark, "judged-rows")
    votes(text_traits(rows), rules).write.parquet(folder)
    voted = spark.read.parquet(folder)
    return judged(voted, rules).where("kept").select("row.*")
