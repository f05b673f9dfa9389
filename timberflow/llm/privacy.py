"""Personal data in texts and the terms around it that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern, and credentials
by the word that announces them. Following information-theoretic sanitisation, the corpus
then tells how strongly a term close to such data reveals it: the pointwise mutual
information of the term with protected data, as a share of the information that the data
itself carries. Terms above the threshold are removed wherever they occur, along with the
data. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.llm.graphs import saved

SPAN = "struct<start:int,end:int,kind:int,value:string>"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: Per kind a cheap test for texts that may have it, and its pattern. What a greedy
#: match takes is never given back here, so possessive quantifiers find the same spans
#: without deep recursion on very long digit runs. A run is only tried from its start, or
#: from the end of the last match, which keeps the search linear on very long runs.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WORD = r"[\p{L}\p{N}_]"
TERM = f"{WORD}+"
#: Words that announce a credential. The last two also have everyday meanings.
SURE_CUES, CUES = r"(?:password|passwd|api[\x20_-]?key|access[\x20_-]?key)", r"(?:token|secret)"
CREDENTIAL_CUES = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{SURE_CUES}|{CUES})(?![\p{{L}}\p{{N}}])"
#: Up to eight words of the same sentence between a cue and what links it to its value.
BETWEEN = r"(?:[^\p{L}\p{N}\n.:=!?]+[\p{L}\p{N}]+){0,8}?"
#: What links a cue to its value: a sign, or a verb unless an ordinary phrase goes on after it.
SIGN = r"[^\p{L}\p{N}\n:=]*[:=]+>?\s*+"
VERB = (r"[^\p{L}\p{N}\n.:=!?]+(?:is|was|ist|est|es)(?=\s)"
        r"(?!\s+(?:an?|the|to|that|not|in|on|at|of|for|by|from|with|what|why|how|when|where|no|now|so|too|very)\s)\s*+")
#: After a sure cue with its sign, and after any with "=", everything is a credential. Else its
#: value has to look like one: quoted, or with a digit, as ordinary words follow such cues too.
QUOTED, WITH_DIGIT, IDENTIFIER = r"""(?=["'`])""", r"(?=\S{4})(?=\S*[0-9])", r"(?=\S{8})(?=\S*[0-9])(?=\S*\p{L})"
#: A credential is its first group: what quotes enclose, or all up to white space.
CREDENTIAL = (rf"{CREDENTIAL_CUES}(?:(?<={SURE_CUES})(?:{SIGN}|{VERB}{QUOTED})|[^\p{{L}}\p{{N}}\n:=]*=+>?\s*+"
              rf"""|{SIGN}(?=["'`][^\s"'`]+["'`])|{BETWEEN}(?:{SIGN}|{VERB}){WITH_DIGIT}|[^\p{{L}}\p{{N}}\n.:=!?]+{IDENTIFIER})"""
              r"""["'`]?((?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)|\S*[^\s.,;:)\]}>"'`])""")
#: Stands for each character of protected data; no text has this noncharacter.
HIDDEN = "\ufdd0"
#: Protected data with all terms that end or begin within 60 characters of it.
NEIGHBOURHOOD = (rf"(?<!{WORD}){WORD}*+[^{HIDDEN}]{{0,60}}+{HIDDEN}++(?:[^{HIDDEN}]{{0,120}}+{HIDDEN}++)*+"
                 rf"[^{HIDDEN}]{{0,60}}+{WORD}*+")
#: A form whose closeness to protected data has a likelihood ratio below this may be near it by chance (1 %).
CHANCE = 6.63
#: Texts with disclosing terms, a few words each, that every executor can hold.
BROADCAST_TEXTS = 500_000


def spans(text: Column, pattern: str | Column, kind: int) -> Column:
    """All leftmost non-overlapping matches as spans in code points, end exclusive."""
    values = F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state.at + F.length(pair.gap)
        end = begin + F.length(pair.value)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair.value.alias("value"))
        return F.struct(end.alias("at"), F.array_append(state.found, span).alias("found"))

    pairs = F.transform(values, lambda v, i: F.struct(F.get(gaps, i).alias("gap"), v.alias("value")))
    return F.aggregate(pairs, start, step, lambda state: state.found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a digit string passes the check-digit test of payment cards."""
    digits = F.reverse(_digits(value))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 0, doubled(F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(F.substring(digits, i, F.lit(1)).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    if kind == "ip":
        # Leading zeros do not count.
        return F.forall(F.split(span.value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(span.value, r"\."), lambda part: F.coalesce(F.substring(F.regexp_replace(part, "^0+(?=.)", ""), 1, 3).cast("int") <= 255, F.lit(True)))
    if kind == "card":
        return F.when(F.length(_digits(span.value)).between(12, 19), _luhn(span.value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(span.value)).between(9, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """The valid emails, IP addresses, cards and phone numbers of a text, by start and kind."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for number, kind in enumerate(KINDS[:4]):
        hint, pattern = PATTERNS[kind]
        found.append(F.when(text.rlike(hint), _valid_spans(text, pattern, number, kind)).otherwise(none))
    return F.array_sort(F.concat(*found))


def _valid_spans(text: Column, pattern: str, number: int, kind: str) -> Column:
    return F.filter(spans(text, pattern, number), lambda s: _valid(s, kind))


def credential_spans(text: Column) -> Column:
    """The values that a cue word announces, whatever they look like."""
    values = F.regexp_extract_all(text, F.lit(CREDENTIAL), F.lit(1))
    # A match may go on after its value only by what it looks ahead for, so both end together.
    found = F.transform(spans(text, CREDENTIAL, 4), lambda s, i: F.struct(
        (s.end - F.length(F.get(values, i))).alias("start"), s.end.alias("end"), s.kind.alias("kind"), F.get(values, i).alias("value")))
    return F.when(text.rlike(CREDENTIAL_CUES), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def replaced(text: Column, found: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``mark(at, span)`` for each span of ``found``, where ``at`` is the end of those before it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(state.parts, F.array(between, mark(state.at, span))).alias("parts"))

    return F.aggregate(found, start, step, lambda s: F.concat(F.array_join(s.parts, ""), F.substring(text, s.at + 1, F.length(text))))


def hidden(text: Column, found: Column) -> Column:
    """``text``, as long as before, with the characters of the spans hidden."""
    return F.when(F.size(found) > 0, replaced(F.translate(text, HIDDEN, " "), found, lambda at, s: F.repeat(
        F.lit(HIDDEN), F.greatest(s.end - F.greatest(at, s.start), F.lit(0))))).otherwise(text)


def term_shape(term: Column) -> Column:
    """The shape of a term with digits, else null.

    Identifiers are nearly all unique, so only their shape can recur in a corpus.
    """
    size = F.when(F.length(term) >= 16, "long>").otherwise("short>")
    return F.when(term.rlike("^[0-9]+$"), "<number>").when(term.rlike("[0-9]"), F.concat(F.lit("<id "), size))


def _forms(term: Column) -> Column:
    """What a term counts as: itself, and its shape if it has digits."""
    return F.explode(F.array_compact(F.array(term, term_shape(term))))


def _neighbours(text: Column) -> Column:
    """The terms close to hidden data, each occurrence once, with a hash of the passage it stands in.

    Words that announce credentials are left out: they tell that there is one, not which.
    """

    def terms(passage: Column) -> Column:
        context = F.xxhash64(F.regexp_replace(passage, "[0-9]+", "0"))
        found = F.regexp_extract_all(F.regexp_replace(passage, CREDENTIAL_CUES, " "), F.lit(TERM), F.lit(0))
        return F.transform(found, lambda t: F.struct(F.lower(t).alias("term"), context.alias("context")))

    regions = F.regexp_extract_all(text, F.lit(NEIGHBOURHOOD), F.lit(0))
    return F.flatten(F.transform(F.flatten(F.transform(regions, lambda r: F.split(r, f"{HIDDEN}+"))), terms))


def disclosing_terms(texts: DataFrame, support: int, threshold: float) -> DataFrame:
    """``term``: the terms, in lower case, whose presence in ``texts`` (text) reveals protected data.

    With e the event of standing close to protected data, disclosure is PMI(form, e) over
    the information -log p(e): 1 if the form only occurs there, 0 if it is independent.
    Copies would count one passage many times, so each distinct neighbourhood counts
    once, and a form needs ``support`` of them and more closeness than chance gives. Parts
    of credentials that no word looks like disclose them without any support.
    """
    spark, text = texts.sparkSession, F.col("text")
    found = texts.select("text", F.array_sort(F.concat(personal_spans(text), credential_spans(text))).alias("protected")).where(F.size("protected") > 0)
    found = saved(spark, found.select(
        _neighbours(hidden(text, F.col("protected"))).alias("near"),
        F.flatten(F.transform("protected", lambda s: F.transform(F.regexp_extract_all(s.value, F.lit(TERM), F.lit(0)), lambda t: F.struct(
            F.lower(t).alias("term"), (s.kind == 4).alias("credential"))))).alias("inside")), "personal-data")
    near = found.select(F.explode("near").alias("n")).select("n.*")
    inside = found.select(F.explode("inside").alias("i")).select("i.*")
    # Protected data itself is no evidence for or against the terms that it is made of.
    words = texts.select(F.explode(F.split("text", f"[^{WORD[1:-1]}]+")).alias("word")).where("word <> ''").groupBy("word").count()
    words = words.select(F.lower("word").alias("term"), "count").unionAll(inside.groupBy("term").count().select("term", -F.col("count")))
    # Counted once for both the total and the join.
    words = saved(spark, words.select(_forms(F.col("term")).alias("form"), F.col("form").startswith("<").alias("shape"), "count")
                  .groupBy("form", "shape").agg(F.sum("count").alias("total")), "term-counts")
    total, close = words.where("not shape").agg(F.sum("total")).first()[0], near.count()
    secrets = inside.where(F.col("credential") & (F.length("term") >= 8) & F.col("term").rlike("[0-9]") & F.col("term").rlike("[^0-9_]")).select("term")
    if not total or not close:
        return secrets.distinct()
    p = min(close / total, 0.999999)
    counted = near.select(_forms(F.col("term")).alias("form"), "context").groupBy("form").agg(
        F.count("*").alias("close"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= support)
    share = F.least(F.col("close") / F.col("total"), F.lit(1.0))
    away = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - p))).otherwise(0.0)
    forms = counted.join(words, "form").where(F.log(share / p) / -F.log(F.lit(p)) >= threshold).where(
        2 * F.col("close") / share * (share * F.log(share / p) + away) >= CHANCE).select("form")
    return near.select("term").distinct().select("term", _forms(F.col("term")).alias("form")).join(forms, "form").select(
        "term").unionAll(secrets).distinct()


def with_spans(docs: DataFrame, support: int, threshold: float) -> DataFrame:
    """``docs`` (text, never null) with ``text_key``, ``base`` and ``all`` spans, by start and kind."""
    spark, none = docs.sparkSession, F.array().cast(f"array<{SPAN}>")
    terms = saved(spark, disclosing_terms(docs.select("text"), support, threshold), "disclosing-terms")
    words = docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.split("text", f"[^{WORD[1:-1]}]+"))).alias("word"))
    hits = saved(spark, words.withColumn("term", F.lower("word")).join(terms, "term").groupBy("text_key").agg(
        F.collect_set("word").alias("words")), "disclosing-texts")
    if hits.count() <= BROADCAST_TEXTS:
        # Else all texts would be shuffled.
        hits = F.broadcast(hits)
    found = docs.withColumn("text_key", F.xxhash64("text")).join(hits, "text_key", "left")
    found = found.withColumn("base", personal_spans(F.col("text"))).withColumn(
        "protected", F.array_sort(F.concat("base", credential_spans(F.col("text")))))
    pattern = F.concat(F.lit(f"(?<!{WORD})(?:"), F.array_join("words", "|"), F.lit(f")(?!{WORD})"))
    others = F.when(F.col("words").isNotNull(), spans(hidden(F.col("text"), F.col("protected")), pattern, 4)).otherwise(none)
    return found.withColumn("all", F.array_sort(F.concat("protected", others))).drop("words", "protected")


def private_spans(spark: SparkSession, docs: DataFrame, support: int = 3, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_key``, ``base`` and ``all`` spans for each row of ``docs`` (doc_id, text).

    ``base`` holds the pattern matches, ``all`` also credentials and the disclosing terms, both
    by start and kind. Null and empty texts have none. ``text_key`` is a hash of the text: rows
    with equal texts have equal spans, whatever their ids.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_spans(texts, support, threshold).select("doc_id", "text_key", "base", "all")


def _listed(column: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def document_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data spans of every document."""
    found = private_spans(spark, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *(_count(n, k) for n, k in enumerate(KINDS[:4])),
                        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("all").alias("spans"))


def _count(number: int, kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s.kind == number)).cast("long").alias(f"n_{kind}")


def sanitise(spark: SparkSession, docs: DataFrame, support: int = 3, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[email]``.

    Overlapping spans become one replacement, named for the first. Texts without personal
    data, nulls included, stay as they are; a column ``n_chars`` follows a changed text.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found, names = with_spans(rows, support, threshold), F.array(*map(F.lit, KINDS))
    tag = lambda at, s: F.when(s.start >= at, F.concat(F.lit("["), F.get(names, s.kind), F.lit("]"))).otherwise("")
    changed = F.size("all") > 0
    found = found.withColumn("new", F.when(changed, replaced(F.col("text"), F.col("all"), tag)).otherwise(F.col("row.text")))
    values = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.col("new")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(changed, F.length("new").cast(docs.schema["n_chars"].dataType)).otherwise(values["n_chars"])
    return found.select(*(value.alias(c) for c, value in values.items()))
