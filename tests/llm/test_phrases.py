"""Phrase fingerprints: phrases by a plain parser, edited copies by plain string work, and how well likeness tells texts apart."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.llm import phrases


def test_phrases_are_the_shortest_new_ones():
    assert phrases.cut_phrases("aababcabcd", set()) == (["a", "ab", "abc", "abcd"], "")
    known: set[str] = set()
    first, begun = phrases.cut_phrases("aabab", known)
    second, rest = phrases.cut_phrases("cabcdab", known, begun)
    assert (first + second, rest) == phrases.cut_phrases("aababcabcdab", set())


def test_likeness_estimates_the_share_of_common_phrases():
    rng = random.Random(3)
    common, own_a, own_b = ([f"{k}{rng.random()}" for _ in range(n)] for k, n in (("c", 3000), ("a", 1000), ("b", 1000)))
    a, b = (phrases.signature(phrases.smallest_hashes(common + x)) for x in (own_a, own_b))
    assert phrases.likeness(a, b) == pytest.approx(0.6, abs=0.13)  # three standard errors


@pytest.fixture(scope="module")
def rows():
    """Invented texts out of order, with a null, an empty, a one-letter, a long and a repeated row."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(3000)]
    made = [(i * 3, " ".join(rng.choices(words, k=rng.randrange(40, 400)))) for i in range(80)]
    made += [(-5, None), (1, ""), (4, "x"), (7, "\U0001f600é" * 50_000), (10, "abc"), (10, "abc"), (None, "no id")]
    rng.shuffle(made)
    return made


def test_edited_copies_and_neighbours(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash", True) for i, t in rows], "doc_id long, text string, run string, guest boolean").repartition(5)
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        quarter = len(text) // 4
        want.append((i, len(text), text[: len(text) - quarter] + following[:quarter]))
    found = phrases.compare_with_next(docs).withColumn("direct", phrases.fingerprint("edited_text"))
    found = found.withColumn("near", phrases.fingerprint_likeness("fingerprint", "edited_fingerprint")).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    assert sorted(((r["doc_id"], r["n_chars"], r["edited_text"]) for r in found), key=key) == sorted(want, key=key)
    assert all(r["direct"] == r["edited_fingerprint"] and r["near"] == r["near_edited"] for r in found)
    long = [r for r in found if r["n_chars"] > 200 and r["doc_id"] != 7]
    assert sum(r["near_edited"] > r["near_next"] for r in long) >= 0.97 * len(long)
    assert len({r["fingerprint"] for r in found if r["doc_id"] == 10}) == 1


def test_tables_with_one_row_and_none(spark):
    one = phrases.compare_with_next(spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")).first()
    assert (one["edited_text"], one["near_next"]) == ("abcdefab", 1.0)
    assert phrases.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([("same text",), ("same text",), ("other",), (None,), ("",)], "text string")
    assert docs.select(phrases.fingerprint(F.col("text")).alias("f")).distinct().count() == 3
