"""The corpus queries and operators on odd rows: long texts, shared phrases, clashing column names, and plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import contamination, language, mixing, personal_data
from starloom.llm import queries


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m[0]))


@pytest.fixture(scope="module")
def made_up():
    """Texts of invented addresses and numbers, broken in many ways."""
    rng = random.Random(1)
    parts = ["a.b@c.de", "x@y", "10.0.0.255", "1.2.3.400", "1.2.3.4.5", "4539 1488 0343 6467", "4539148803436468", "+44 (20) 7946-0958", "+1 2", "12 34", "é", "\U0001f600", "call", "1-2-3", "@", "a@b.c@d.ef"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", ", ", "-"]) for _ in range(rng.randrange(1, 400))) for _ in range(300)] + ["", None]


def test_base_spans_equal_plain_patterns(spark, made_up):
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    for r in personal_data.span_digest(personal_data.find_personal_data(docs)).collect():
        want = base_spans(made_up[r["doc_id"]] or "")
        counts = Counter(s[3] for s in want)
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == tuple(counts[k] for k in personal_data.BASE_KINDS)
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in want).encode()).hexdigest()


def test_secrets_count_beside_a_word_that_names_them(spark):
    """The token is made up for this test."""
    token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, f'token = "{token}"'), (2, f"commit {token}"), (3, "token = averyveryverylongwordwithoutdigits"), (4, "secret/path/to/some/file12345/x")]
    masked = {r[0]: r[1] for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked == dict(rows) | {1: 'token = "<SECRET>"'}


def test_a_long_text_of_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([(1, " x ".join(["12"] * 40_000)), (2, "a@b.cd " * 5_000)], "doc_id long, text string")
    began = time.time()
    sizes = {r["doc_id"]: r["n_email"] for r in personal_data.span_digest(personal_data.find_personal_data(docs)).collect()}
    assert sizes == {1: 0, 2: 5_000} and time.time() - began < 60


def test_a_phrase_that_thousands_of_items_share_seeds_none_of_them(spark):
    """Invented items: all begin alike. Edited copies are still found, in one pass or several."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    items = [["which", "of", "the", "following", *rng.choices(words, k=16)] for _ in range(3000)]
    edited = [w if i % 5 else "changed" for i, w in enumerate(items[7])]
    docs = [(1, " ".join(["which of the following"] * 500)), (2, "before " + " ".join(edited) + " after"), (3, None), (4, "")]
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    read = contamination.Items.read(list(range(3000)), [" ".join(t) for t in items])
    assert len(read.seeds) < 3000 * 18 - 5000
    found = lambda: {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), tests).collect()}
    want = {1: [], 2: [7], 3: [], 4: []}
    assert found() == want
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(contamination, "ITEMS_PER_PASS", 1100)
        assert found() == want


def test_mixing_keeps_columns_whose_names_it_uses_itself(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "ab"[i % 2], i, "s", i, i, i) for i in range(400)], "doc_id long, text string, source string, draw long, steps string, copies long, place long, rated long")
    mixed = mixing.mix_sources(docs, mixing.dampened_weights(docs)).collect()
    assert 300 < len(mixed) < 500
    assert all(r["draw"] == r["copies"] == r["place"] == r["rated"] == r["doc_id"] and r["steps"] == "s" for r in mixed)


def test_languages_keep_a_column_with_the_name_of_a_result(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog sat" if i % 2 else "el perro y la casa", "en" if i % 2 else "es", "kept") for i in range(60)], "doc_id long, text string, lang string, found_language string")
    found = language.identify_languages(docs, language.fit_languages(docs)).collect()
    assert all(r["found_language"] == "kept" and r["lang_pred"] == r["lang"] for r in found)


def test_short_texts_with_an_address_stay_and_unknown_languages_go(spark, small):
    """The address is made up for this test; it is less than a quarter of each text."""
    docs = queries.table(spark, small, "documents")
    model = language.fit_languages(docs.filter("lang <> 'es'"))
    rows = docs.filter("lang IN ('en', 'es') AND n_chars >= 200").select("doc_id", "lang", F.concat(F.lit("write to made.up@example.org "), F.substring("text", 1, 350)).alias("text"))
    found = language.identify_languages(rows, model).groupBy("lang").agg(F.avg(F.col("accepted").cast("int"))).collect()
    assert dict(map(tuple, found)) == {"en": 1.0, "es": 0.0}


def test_held_out_folds_are_predicted_well(spark, small):
    """Languages and quality of documents that were left out of learning."""
    docs = {r["doc_id"]: r["lang"] for r in queries.table(spark, small, "documents").collect()}
    found = [r for r in queries.language_predictions(spark, small).collect() if r["held_out"] and docs[r["doc_id"]] and r["lang_pred"] != "und"]
    assert found and sum(r["lang_pred"] == docs[r["doc_id"]] for r in found) >= 0.95 * len(found)
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, small, "labels").collect()}
    judged = [r for r in queries.quality_scores(spark, small).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert judged and sum(r["predicted"] == labels[r["doc_id"]] for r in judged) >= 0.8 * len(judged)
