"""Benchmark passages inside training documents, also when edited.

Seeds are word n-grams that few test items share; an item made of everyday
phrases keeps its rarest ones. Rarity is judged among the items alone, so leaks,
however frequent, never hide an item. Where a document holds a seed and enough
of the item's words around it, that text is aligned with the item by the
Smith-Waterman algorithm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import Words, hash_words, text_chunks
from starloom.session import new_work_dir

SEED_WORDS = 3
# An n-gram that more items share is no seed, unless it is among the rarest LEAST_SEEDS of an item.
MOST_SHARING, LEAST_SEEDS = 10, 12
# Test items handled in one pass over the documents; bounds what is shipped to each task.
ITEMS_PER_PASS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass
class Items:
    """Test items with the sorted hashes of their n-grams; seed i starts at word ``place[i]`` of item ``owner[i]``."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def read(cls, ids: list, texts: list[str]) -> Items:
        w = hash_words(pa.array(texts, pa.string()), lower=True)
        words = [w.hashes[a:b] for a, b in zip(w.first, w.first[1:])]
        seeds, at = w.windows(SEED_WORDS)
        owner = np.searchsorted(w.first, at, side="right") - 1
        order = np.argsort(seeds, kind="stable")
        seeds, owner, place = seeds[order], owner[order], (at - w.first[owner])[order]
        _, which = np.unique(seeds, return_inverse=True)
        sharing = np.bincount(np.unique(which.astype(np.int64) * len(words) + owner) // max(len(words), 1))[which]
        by_rarity = np.lexsort((seeds, sharing, owner))
        rank = np.empty(len(seeds), np.int64)
        rank[by_rarity] = np.arange(len(seeds)) - np.searchsorted(owner[by_rarity], owner[by_rarity])
        kept = (sharing <= MOST_SHARING) | (rank < LEAST_SEEDS)
        return cls(ids, words, seeds[kept], owner[kept], place[kept])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: share of the item's full score, and the passage words it spans."""
    width = len(passage)
    steps = GAP * np.arange(width + 1)
    above, began = np.zeros(width + 1, np.int64), np.arange(width + 1)
    best, start, end = 0, 0, 0
    for word in item:
        diagonal = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row, source = np.zeros(width + 1, np.int64), np.arange(width + 1)
        down = above[1:] + GAP
        row[1:] = np.maximum(np.maximum(diagonal, down), 0)
        source[1:] = np.where(row[1:] == 0, source[1:], np.where(diagonal >= down, began[:-1], began[1:]))
        level = np.maximum.accumulate(row - steps)  # gaps along the passage
        from_left = np.maximum.accumulate(np.where(row - steps == level, np.arange(width + 1), 0))
        above, began = level + steps, source[from_left]
        at = int(above.argmax())
        if above[at] > best:
            best, start, end = int(above[at]), int(began[at]), at
    return best / (MATCH * max(len(item), 1)), start, end


def _hits(items: Items, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places (word numbers) of item n-grams and where the hash stands among the seeds."""
    grams, at = w.windows(SEED_WORDS)
    if not len(items.seeds) or not len(grams):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.searchsorted(items.seeds, grams)
    hit = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == grams)
    return at[hit], low[hit]


def _find(items: Items, w: Words, min_score: float) -> list[list[dict]]:
    """For each text, the items that align with it well enough."""
    found: list[list[dict]] = [[] for _ in range(len(w.first) - 1)]
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for at, low in zip(*_hits(items, w)):
        text = int(np.searchsorted(w.first, at, side="right")) - 1
        high = low
        while high < len(items.seeds) and items.seeds[high] == items.seeds[low]:
            places[text, int(items.owner[high])].append(int(at - items.place[high]))
            high += 1
    for (text, i), begins in places.items():
        item, best = items.words[i], (0.0, 0, 0)
        slack = len(item) // 2 + SEED_WORDS
        begins = sorted(set(begins))
        groups = np.split(np.array(begins), np.flatnonzero(np.diff(begins) > slack) + 1)
        for near in groups:  # seeds that agree on where the item would begin share an alignment
            a, b = max(w.first[text], near[0] - slack), min(w.first[text + 1], near[-1] + len(item) + slack)
            if np.isin(item, w.hashes[a:b]).mean() < min_score:  # no alignment scores more than the share of words present
                continue
            score, start, end = align(item, w.hashes[a:b])
            best = max(best, (score, int(a + start - w.first[text]), int(a + end - w.first[text])))
        if best[0] >= min_score:
            found[text].append({"item_id": items.ids[i], "score": best[0], "start_word": best[1], "end_word": best[2]})
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``leaks``: the test items that a document contains, with score and the words they span.

    ``benchmark`` has item_id and text. The score is the alignment's share of a
    perfect copy's, so 0.5 still finds a copy with a sixth of its words replaced
    and another sixth lost. Items are taken in passes of ITEMS_PER_PASS, one after
    the other over all documents, so a task never holds more items. Items and
    documents without at least SEED_WORDS words match nothing; null texts count as
    empty; an existing ``leaks`` column is replaced. Repeated rows get equal leaks,
    as do items that differ only in their id; equally good places count as the
    first. Texts of any length are searched whole, and empty tables give no leaks.
    """
    docs = docs.drop("leaks")
    tests = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    passes = -(-tests.count() // ITEMS_PER_PASS)
    kind = f"array<struct<item_id {tests.schema['item_id'].dataType.simpleString()}, score double, start_word int, end_word int>>"
    if not passes:
        return docs.withColumn("leaks", F.array().cast(kind))
    text_key = F.struct(F.xxhash64("text"), F.hash("text"), F.length("text"))
    stored = new_work_dir(docs.sparkSession, "leaks") if passes > 1 else None
    for i in range(passes):
        rows = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).distinct().orderBy("item_id", "text").collect()
        items = Items.read([r["item_id"] for r in rows], [r["text"] for r in rows])
        found = _finder(docs, items, min_score, kind)("text")
        if passes == 1:
            return docs.withColumn("leaks", found)
        leaks = docs.select(text_key.alias("key"), found.alias("leaks")).filter(F.size("leaks") > 0)
        leaks.dropDuplicates(["key"]).write.mode("append").parquet(stored)
    every = docs.sparkSession.read.parquet(stored).groupBy("key").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key.alias("of_text")).join(every, F.col("of_text") == F.col("key"), "left")
    return marked.select(*[F.col("row").getField(c).alias(c) for c in docs.columns], F.coalesce("leaks", F.array().cast(kind)).alias("leaks"))


def _finder(docs: DataFrame, items: Items, min_score: float, kind: str):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        rows = [r for part in text_chunks(texts) for r in _find(shared.value, hash_words(part, lower=True), min_score)]
        id_type = pa.string() if any(isinstance(x, str) for x in shared.value.ids) else pa.int64()
        fields = [("item_id", id_type), ("score", pa.float64()), ("start_word", pa.int32()), ("end_word", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return found
