"""Quality, licences, privacy and near-duplicates on small made-up documents."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_documents, prose
from timberflow.llm import licences, near_duplicates, privacy, quality


def test_quality_counts_and_verdicts(spark):
    good = [prose(i, 120) + ".\n" + prose(i + 500, 60) for i in range(40)]
    junk = ["| " + " | ".join(prose(i, 80).split()) for i in range(8)] + ["buy now " * 60 for _ in range(4)]
    docs = documents(spark, [*good, *junk, None, "", "same line\nsame line\na b c a b c"])
    rows = {r.doc_id: r for r in quality.quality_verdicts(spark, docs).collect()}
    assert all(rows[i].kept for i in range(40))
    assert not any(rows[i].kept for i in range(40, 55))
    last = rows[54]
    assert (last.n_words, last.n_dup_lines, last.n_repeat_words, last.n_symbols) == (10, 1, 6, 0)
    kept = quality.keep_good(spark, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(40))
    assert quality.keep_good(spark, docs.limit(0)).count() == 0


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality as label")
    judged = quality.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == (r.label == 1) for r in judged) >= 0.95 * len(judged)


def test_licence_phrases(spark):
    docs = documents(spark, [
        "Released under the MIT License. And again: under the mit-license!", "cc by-nc, Apache License, Version 2.0",
        "under the license mit", None, "Licensed under the GNU General Public License, version 3."])
    rows = {r.doc_id: r for r in licences.licence_report(docs).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (11, 2, 1, 7, "mit")
    assert rows[1].base_labels == "apache-2,cc-by-nc" and 0 < rows[1].score <= 1
    assert [rows[i].n_base for i in (2, 3, 4)] == [0, 0, 0] and rows[2].labels == "" and rows[4].labels == "gpl"
    assert licences.licence_report(docs.limit(0)).count() == 0
    assert licences.licence_report(odd_documents(spark)).count() == 8


def test_personal_data_and_disclosing_terms(spark):
    # Made-up addresses, numbers and tokens.
    texts = [f"é {prose(i, 20)} token = \"{i}f3ab{i}c9d27e1b{i}44\" {prose(i + 90, 9)}" for i in range(6)]
    texts += ["write to a.b@mail.example.org or +49 (30) 555-0101", "pay 4111 1111 1111 1111 not 4111 1111 1111 1112",
              "host 10.0.0.255 not 10.0.0.256", None, ""]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in privacy.private_spans(spark, docs).collect()}
    kinds = lambda i: [privacy.KINDS[s.kind] for s in rows[i]["all"]]
    assert kinds(6) == ["email", "phone"] and kinds(7) == ["card"] and kinds(8) == ["ip"] and kinds(9) == kinds(10) == []
    assert all(kinds(i) == ["term"] for i in range(6))
    for i, row in rows.items():
        assert all(texts[i][s.start : s.end] == s.value for s in row["all"])
    clean = {r.doc_id: r for r in privacy.sanitise(spark, docs).collect()}
    assert clean[6].text == "write to [email] or [phone]" and clean[6].n_chars == len(clean[6].text)
    assert "c9d27e1b" not in clean[0].text and clean[9].text is None
    assert privacy.sanitise(spark, docs).columns == docs.columns
    assert privacy.sanitise(spark, docs.limit(0)).count() == 0


def test_terms_around_personal_data_go_wherever_they_occur(spark):
    # Made-up names, addresses and secrets.
    texts = [f"{prose(i, 40)} Janet Roe <j{i}@mail.example.org> {prose(i + 50, 40)}" for i in range(6)]
    texts += [f"{prose(200, 60)} with Janet at noon {prose(201, 60)} then Roe left", "the password for the server is x9k2mmq7 today",
              f"{prose(202, 30)} x9k2mmq7 {prose(203, 30)}", "token = aaa.bbb.ccc, " + prose(204, 9)] + [prose(i, 200) for i in range(300, 320)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark, documents(spark, texts)).collect()}
    assert not any(re.search("Janet|Roe|x9k2mmq7|aaa|bbb|ccc", text) for text in clean.values())
    assert clean[6] == re.sub("Janet|Roe", "[term]", texts[6])
    assert all(clean[i] == texts[i] for i in range(10, 30))


def test_announced_credentials_need_no_support(spark):
    # Made-up credentials, and made-up hashes away from them.
    secrets = {"password: correcthorse": "correcthorse", "my password is 'correct horse'": "correct horse", "API_KEY=90210": "90210",
               '{"client_secret": "opensesame"}': "opensesame", "token 5f3ab09c9d27e1b4": "5f3ab09c9d27e1b4"}
    texts = [f"{prose(i, 30)}\n{line}\n{prose(i + 40, 30)}" for i, line in enumerate(secrets)]
    texts += [f"{prose(i, 30)} {i}f3ab{i}c9d27e1b{i}44 {prose(i, 30)}" for i in range(100, 140)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark, documents(spark, texts)).collect()}
    for i, secret in enumerate(secrets.values()):
        assert clean[i] == texts[i].replace(secret, "[term]")
    assert all(clean[i] == texts[i] for i in range(5, 45))


def test_ordinary_words_after_a_cue_stay(spark):
    texts = ["Our password policy was strict last year.", "The password manager is slow.", "The secret: patience and good wood.",
             "A token 10 of them, a secret 2019-2020 plan.", "The token is gone. Whose password is it?"]
    texts = [f"{prose(i, 30)}\n{line}\n{prose(i + 40, 30)}" for i, line in enumerate(texts)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark, documents(spark, texts)).collect()}
    assert clean == dict(enumerate(texts))


def test_personal_data_patterns_equal_a_plain_search(spark):
    # Made-up strings of the characters that the patterns turn on, and very long runs.
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab@@..%-12 \n") for _ in range(60)) for _ in range(300)]
    texts += ["".join(rng.choice("19....+( ") for _ in range(60)) for _ in range(300)]
    texts += ["a" * 300_000 + " x@y.zz 1.2.3.4 " + "7" * 300_000, "a@b.c%d@e.f_1@2.3"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rows = documents(spark, texts).select("doc_id", privacy.personal_spans(F.col("text")).alias("found")).collect()
    for row in rows:
        text = texts[row.doc_id]
        short = text if len(text) < 1000 else text[299_990:-299_990]
        for number, kind in enumerate(plain):
            want = [m.group() for m in re.finditer(plain[kind], short) if kind == "email" or max(map(int, m.group().split("."))) <= 255]
            assert [s.value for s in row.found if s.kind == number] == want


def brute_components(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return label


def test_near_duplicates_equal_all_pairs(spark):
    texts = [None, "", "one", "one", "One two", prose(1, 200)]
    for k in range(60):
        # Variants at about the threshold: some are linked only through others.
        words = prose(1, 200).split()
        words[k % 200 : k % 200 + 1 + k % 14] = [f"w{k}x{j}" for j in range(1 + k % 14)]
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    for width in (2, 5):
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark, docs, width).collect()}
        assert got == brute_components(dict(enumerate(texts)), width)


def test_one_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.keep_one(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, i) for i in range(6)] + [(True, 0)]
    assert near_duplicates.keep_one(spark, docs.limit(0)).count() == 0
