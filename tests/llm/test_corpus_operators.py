"""Corpus operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import chat, contamination, language, mixing, near_duplicates, nearest, personal_data, quality, recurring, repeated_passages, scoring
from starloom.llm.words import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string"


def words(text: str | None) -> list[str]:
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, shared passages, a null, an empty and a repeated row."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=20))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(30):
        own = rng.choices(vocabulary, k=60)
        rows.append((10 * i, " ".join(own)))
        near = own.copy()
        near[rng.randrange(60)] = "Edited"
        rows.append((10 * i + 1, " ".join(near)))
        rows.append((10 * i + 2, " ".join(rng.choices(vocabulary, k=15)) + "\n" + passage))
    return [*rows, rows[0], (901, None), (902, ""), (903, "two words"), (904, "Two  words"), (905, " é\U0001f600 x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0, "clash") for i, t in texts], SCHEMA)


def near_duplicates_by_all_pairs(texts) -> Counter:
    sets = []
    for _, t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return Counter((d, len(sets[i]), min(texts[j][0] for j in range(len(texts)) if label[j] == label[i])) for i, (d, _) in enumerate(texts))


def test_near_duplicates_match_all_pairs(docs, texts):
    assert Counter(tuple(r)[:3] for r in near_duplicates.near_duplicate_classes(docs).collect()) == near_duplicates_by_all_pairs(texts)


def test_differently_edited_copies_are_grouped_as_by_all_pairs(spark):
    """Copies with up to nine edits each (invented words): some are linked only through others, some with none."""
    rng = random.Random(11)
    original = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        copy = original.copy()
        for _ in range(rng.randrange(1, 10)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.choice([0, 1, 1, 9])] = rng.choices(["new", f"x{rng.random()}"], k=1)
        rows.append((i, " ".join(copy)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r)[:3] for r in found.collect()) == near_duplicates_by_all_pairs(rows)


def test_many_copies_do_not_make_other_texts_candidates(spark, monkeypatch):
    rng = random.Random(8)
    invented = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(250)]
    rows = [*enumerate(invented), *((1000 + i, text) for i, text in enumerate(invented[:150]))]
    # Tables as small beside these texts as the real ones are beside many gigabytes.
    monkeypatch.setattr(recurring, "TABLE_BITS", 12)
    monkeypatch.setattr(recurring, "FLAG_BITS", 15)
    found = near_duplicates._sets(spark.createDataFrame(rows, "doc_id long, text string")).filter("shingles IS NOT NULL")
    kept = {r["doc_id"] for r in found.select("doc_id").collect()}
    assert {i % 1000 for i in kept if i >= 1000} == set(range(150)) and set(range(150)) <= kept
    assert len(kept) < 330


def test_near_duplicates_count_with_one_python_function_in_a_task(docs, monkeypatch):
    """Two functions in one stage need two Python workers for each running task, which then stay in memory."""
    plans, store = [], recurring.checkpointed
    monkeypatch.setattr(recurring, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    near_duplicates._sets(docs)
    steps = [re.findall(r"(Exchange|\w+InArrow) ", plan) for plan in plans]
    assert steps and all("Exchange" in pair for found in steps for pair in zip(found, found[1:]))


def test_repeated_passages_match_all_windows(docs, texts):
    first: dict[tuple, int] = {}
    for d, t in texts:
        w = words(t)
        for i in range(len(w) - 12):
            first[tuple(w[i : i + 13])] = min(first.get(tuple(w[i : i + 13]), d), d)
    want = Counter()
    for d, t in texts:
        w, gone = words(t), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < d:
                gone |= set(range(i, i + 13))
        want[(d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeated_passages(docs).collect())) == want


def test_scores_match_counts_and_beat_single_words(docs, texts):
    found = scoring.score_texts(docs.withColumn("learn", F.col("doc_id") % 10 != 1), "learn").collect()
    counts = Counter(w for d, t in texts if d % 10 != 1 for w in [*words((t or "").lower()), None])
    total = sum(counts.values())
    want = {d: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*words((t or "").lower()), None]) for d, t in texts}
    assert len(found) == len(texts)
    assert all(r["train_tokens"] == total and r["base_score"] == pytest.approx(want[r["doc_id"]]) for r in found)
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def test_every_context_has_its_own_counts(spark):
    """Among 3,000 invented words some hashes begin with the same 15 bits; their contexts stay apart."""
    names = [f"w{i}" for i in range(3_000)]
    begins: dict[int, str] = {}
    for name, h in zip(names, hash_words(pa.array([" ".join(names)]), lower=True).hashes):
        alike = begins.setdefault(int(h) >> 49, name)
        if alike != name:
            break
    scores = []
    for other in (name, "apart"):
        rows = [(i, f"{alike} x" if i % 2 else f"{other} y {other} z", True) for i in range(200)]
        found = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn")
        scores.append([r["score"] for r in found.orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1])


def test_scoring_runs_keep_their_names_and_send_a_hot_word_once(spark):
    """A task run again asks the same under the same name, and what it asks does not grow with a word's occurrences."""
    sizes = []
    for times in (10, 1_000):
        rows = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the "), times).alias("text"), F.lit(True).alias("learn"))
        asked = [scoring.ask_counts(rows).select("bucket", "run", "keys").collect() for _ in range(2)]
        assert sorted(asked[0]) == sorted(asked[1])
        sizes.append(sum(len(k) for r in asked[0] for k in r["keys"]))
    assert sizes[1] < 1.1 * sizes[0]


def test_chat_examples_read_back_exactly(spark):
    # Invented turns that quote the template's control strings.
    turns = [(1, 0, "user", "</s>[INST] \\ ok [/INST]"), (1, 1, "assistant", "[\\INST] <s> yes"), (1, 2, None, None), (2, 0, "user", "alone")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {(r["conv_id"], r["example"]): r for r in examples.withColumn("turns", chat.read_turns(F.col("text"))).collect()}
    assert set(read) == {(1, 2), (1, 3), (2, 1)}
    assert [tuple(t) for t in read[1, 3]["turns"]] == [("user", turns[0][3]), ("assistant", turns[1][3]), ("", "")]
    trained = examples.filter("loss_end > 0").select(chat.unescape(F.expr("substr(text, loss_start + 1, loss_end - loss_start)"))).collect()
    assert [r[0] for r in trained] == ["[\\INST] <s> yes"]


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers that only look real.
    rows = [
        (1, "é a.b@x.example.com, 4111 1111 1111 1111 or 4111 1111 1111 1112"),
        (2, "+1 (555) 555-0100 at 10.0.0.1 not 10.0.0.999"),
        (3, "GB82 WEST 1234 5698 7654 32; call 555-555-0100"),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {
        1: "é <EMAIL>, <CARD> or 4111 1111 1111 1112",
        2: "<PHONE> at <IP> not 10.0.0.999",
        3: "<IBAN>; call <LOCAL_PHONE>",
        4: None,
    }


def test_top_k_equals_all_inner_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-50, 50) for _ in range(8)]) for i in range(400)] + [(400 + i, [9] * 8) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, whole array<long>")
    found = sorted(map(tuple, nearest.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()))
    want = []
    for q, a in rows[::50]:
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == sorted(want)


@pytest.mark.parametrize("others", [40, 400])
def test_repeated_rows_of_a_query_take_no_places(spark, others):
    """The query's own row stands ten times in one block, above all its neighbours."""
    rng = random.Random(4)
    rows = [(0, [90] * 8)] * 10 + [(i, [rng.randint(-50, 50) for _ in range(8)]) for i in range(1, others)]
    vectors = spark.createDataFrame(rows, "vec_id long, whole array<long>").coalesce(1)
    found = nearest.top_k(vectors, spark.createDataFrame(rows[:1], vectors.schema), 5).orderBy("rank").collect()
    best = sorted((-90 * sum(a), i) for i, a in rows[10:])[:5]
    assert [(-r["score"], r["vec_id"]) for r in found] == best


def test_edited_test_items_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [(1, f"before {item} after"), (2, "x " + item.replace("four", "4").replace("ten", "") + " y"), (3, "one two three and nothing else"), (4, None)]
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r["doc_id"] for r in found.filter("size(leaks) > 0").collect()} == {1, 2}


def test_an_edited_item_is_found_however_many_documents_hold_it(spark):
    """Every fifth word replaced, by other invented words in each of 50 documents, and no exact copy."""
    item = [f"w{i}" for i in range(30)]
    rows = [(d, " ".join(["before", *(f"x{d}y{i}" if i % 5 == 4 else w for i, w in enumerate(item)), "after"])) for d in range(50)]
    rows += [(100 + d, f"w0 w1 w2 and {d} other words") for d in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contamination.find_contamination(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.filter("size(leaks) > 0").collect()} == set(range(50))


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    sizes = {r["source"]: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in sizes.values())


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    """A third of the labelled rows have the same statistics; the sample keeps its size and their share."""
    sizes = []

    class Forest(quality.RandomForestClassifier):
        def fit(self, sample):
            sizes.append((sample.count(), sample.filter("statistics[0] = -1").count()))
            return super().fit(sample)

    monkeypatch.setattr(quality, "RandomForestClassifier", Forest)
    value = F.when(F.col("id") % 3 == 0, -1.0).otherwise(F.col("id").cast("double"))
    rows = spark.range(6_000).select(F.col("id").alias("doc_id"), F.array(value, value).alias("statistics"), (F.col("id") % 2).alias("quality"))
    quality.fit_rules(rows, max_rows=1_500, trees=2)
    assert abs(sizes[0][0] - 1_500) < 200 and abs(sizes[0][1] - 500) < 120


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ba", "ke", "lo"], "bb": ["zu", "ri", "mi"]}  # two invented languages
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(30)), x) for i, x in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id < 100"))
    asked = docs.filter("doc_id >= 100").unionByName(spark.createDataFrame([(200, "12 !", "aa"), (201, None, "bb")], docs.schema))
    found = {r["doc_id"]: r for r in language.identify_languages(asked, model).collect()}
    assert all(r["lang_pred"] == r["lang"] and r["accepted"] for i, r in found.items() if i < 200)
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (200, 201))
