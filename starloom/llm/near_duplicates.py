"""Exact near-duplicate classes: documents linked by the Jaccard similarity of their word shingles.

Candidates come from prefixes of the shingle sets, rarest shingles first. A set
whose prefix would meet many others gets a longer prefix, and must then share
more of it with another set before the two are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import small_batches
from starloom.llm.recurring import HELD_HASHES, document_keys, joined_hashes, look_up, recurrences, recurring_by_document
from starloom.llm.words import hash_words, mix, text_chunks
from starloom.session import bounded_broadcast, checkpointed, new_work_dir, shuffles_dropped

SHINGLE_WORDS = 5
PERCENT = 75
# A prefix may grow to ask for at most this many shared shingles.
MOST_MATCHES = 16
# Rounds that link large groups through central sets before the remaining pairs are compared.
STAR_ROUNDS = 2


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, all in one array, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    w = hash_words(texts, lower=True)
    shingles, at = w.windows(SHINGLE_WORDS)
    text = np.searchsorted(w.first, at, side="right") - 1
    sizes = np.diff(w.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        whole = []
        for i in short:
            h = np.uint64(sizes[i])
            for x in w.hashes[w.first[i] : w.first[i + 1]]:
                h = mix(np.array([h]))[0] ^ x
            whole.append(h)
        shingles = np.concatenate([shingles, mix(np.array(whole, np.uint64))])
        text = np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def row_id() -> Column:
    """Tells rows apart that share a doc_id but not a text."""
    return F.xxhash64("doc_id", "text")


def _missing(n: np.ndarray | int):
    """How many of n shingles a linked set may lack."""
    return n - (-(-PERCENT * n // 100))


def _first_prefix(n):
    """Matches asked for in the first filter, whose order is that of the hashes."""
    return 1 + n // 16


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id of every document; ``shingles`` only where a linked document may exist."""

    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        return document_keys(batch.column("row_id").to_numpy())

    def prefixes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, at = keys_of(batch), 0
        for texts in text_chunks(batch.column("text")):
            shingles, first = shingle_sets(texts)
            n = np.diff(first)
            place = np.arange(len(shingles)) - np.repeat(first[:-1], n)
            chosen = place < np.repeat(_missing(n) + _first_prefix(n), n)
            yield shingles[chosen], np.repeat(keys[at : at + len(texts)], n)[chosen]
            at += len(texts)

    rows = docs.select("doc_id", "text", row_id().alias("row_id"))
    shared = docs.sparkSession.sparkContext.broadcast(recurring_by_document(rows.select("text", "row_id"), prefixes, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = uuid4().int >> 66, 0
        for batch in batches:
            hits, at = look_up(shared.value, keys_of(batch)), 0
            for texts in text_chunks(batch.column("text")):
                shingles, first = shingle_sets(texts)
                n = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
                ids = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64))
                fewest = _first_prefix(-(-PERCENT * n // 100))  # what the smallest possible partner asks for
                keep = (n > 0) & (hits[at : at + len(texts)] >= np.minimum(fewest, 255))
                if size >= HELD_HASHES:
                    part, size = uuid4().int >> 66, 0
                size += int(n[keep].sum())
                rows = [shingles[a:b].tobytes() if k else None for a, b, k in zip(first, first[1:], keep)]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(at, len(texts)) for c in ("doc_id", "row_id")], pa.array(n), pa.array(ids.view(np.int64)), pa.array([part] * len(texts)), pa.array(rows, pa.binary())],
                    ["doc_id", "row_id", "n_shingles", "set_id", "part", "shingles"],
                )
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(measure, f"doc_id {kind}, row_id long, n_shingles long, set_id long, part long, shingles binary")
    return _stored(found.withColumn("row", F.monotonically_increasing_id()), shared)


def _stored(df: DataFrame, used: Broadcast | None = None) -> DataFrame:
    """Write a large intermediate table to the shared folder and read it back, so later steps read only their columns.

    A broadcast that only this table needed is released.
    """
    path = new_work_dir(df.sparkSession, "near-duplicates")
    with small_batches(df.sparkSession), shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    if used:
        used.destroy()
    return df.sparkSession.read.parquet(path)


def _prefix_entries(sets: DataFrame) -> DataFrame:
    """Stored rows (shingle, set_id, matches, rare, size): the adaptive prefix of each distinct set.

    ``matches`` is how many shared prefix shingles the set asks for, ``rare`` how
    many of its ``size`` shingles no other set has.
    """

    def prefix(part: pa.Table, recurring: pa.Table) -> pa.Table:
        found = np.unique(joined_hashes(part.column("shingles")))
        counts = np.frombuffer(b"".join(recurring.sort_by("bucket").column("counts").to_pylist()), np.uint8)
        out = []
        for set_id, x in zip(part.column("set_id").to_pylist(), part.column("shingles")):
            shingles = np.frombuffer(x.as_py(), np.uint64)
            n = len(shingles)
            count = counts[np.searchsorted(found, shingles)].astype(np.int64)
            order = np.lexsort((shingles, count))
            rare = int((count == 0).sum())
            costs = np.cumsum(count[order])
            base = n - (-(-PERCENT * n // 100))
            asked = np.arange(1, min(MOST_MATCHES, n - base) + 1)
            # A prefix of total count c meets at most c / matches sets often enough; reading it costs c as well.
            cost = costs[base + asked - 1]
            matches = int(asked[np.argmin(cost + 20 * cost / asked)])
            kept = shingles[order[rare : base + matches]]
            out.append((kept, np.full(len(kept), set_id), np.full(len(kept), matches), np.full(len(kept), rare), np.full(len(kept), n)))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table([pa.array(columns[0].view(np.int64)), *[pa.array(c.astype(np.int64)) for c in columns[1:]]], ["shingle", "set_id", "matches", "rare", "size"])

    parts = sets.select("part", "set_id", "shingles")
    entries = parts.groupBy("part").cogroup(recurrences(parts).groupBy("part"))
    return _stored(entries.applyInArrow(prefix, "shingle long, set_id long, matches long, rare long, size long"))


def connected(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows (a, b): (node, component), the smallest node of each.

    Every round joins each node to the smallest label around it and then follows
    labels twice as far, so rounds grow with the logarithm of a chain's length.
    """
    both = checkpointed(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("least"))
        lower = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "least").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        moved = checkpointed(lower.join(onward, "lower").select("node", "component", F.least("lower", "onward").alias("next")))
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.filter("next < component").isEmpty():
            return labels


def _apart(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles only one of two sets has."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
        merged = np.sort(np.concatenate([x, y]), kind="stable")
        out.append(len(merged) - 2 * int((merged[1:] == merged[:-1]).sum()))
    return pa.array(out, pa.int64())


def _near(apart: Column, sizes: Column) -> Column:
    """Whether sets of these summed sizes reach PERCENT if ``apart`` shingles are in only one of them."""
    return (100 + PERCENT) * apart <= (100 - PERCENT) * sizes


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``apart``, how many shingles only one of the sets a and b has.

    While the pairs are few enough to be shipped to every task, only the sets they
    name are moved.
    """
    wanted = checkpointed(pairs)
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    members = left.join(bounded_broadcast(wanted), "a")
    hubs = right.join(bounded_broadcast(wanted.select("b").distinct()), "b", "left_semi")
    return members.join(hubs, "b").select(*pairs.columns, F.arrow_udf(_apart, "long")("of_a", "of_b").alias("apart"))


def _enough(pairs: DataFrame) -> DataFrame:
    """Pairs that share as many prefix shingles as the less demanding of the two asks for."""
    sides = [c for c in pairs.columns if c not in ("a", "b", "asked")]
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("asked").alias("asked"), *[F.first(c).alias(c) for c in sides])
    return counted.filter("shared >= asked").drop("shared", "asked")


def _star_pairs(entries: DataFrame, centre: Column) -> DataFrame:
    """Each shingle's sets paired with one central set of another component."""
    hub = entries.groupBy("shingle").agg(F.min_by(F.struct("set_id", "component", "matches", "rare", "size"), centre).alias("hub"))
    met = entries.join(hub, "shingle").filter("component <> hub.component")
    met = met.filter(100 * F.least("size", "hub.size") >= PERCENT * F.greatest("size", "hub.size"))
    return met.select(
        F.col("set_id").alias("a"),
        F.col("hub.set_id").alias("b"),
        F.least("matches", "hub.matches").alias("asked"),
        F.col("rare").alias("rare_a"),
        F.col("hub.rare").alias("rare_b"),
        F.col("size").alias("size_a"),
        F.col("hub.size").alias("size_b"),
    )


def _surroundings(measured: DataFrame) -> DataFrame:
    """Rows (set_id, hub, away, rare, size): each set's distance to the central set that most sets were compared with."""
    members = measured.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.col("apart").alias("away"), F.col("rare_a").alias("rare"), F.col("size_a").alias("size"))
    hubs = measured.groupBy(F.col("b").alias("hub")).agg(F.count("*").alias("met"), F.first("rare_b").alias("rare"), F.first("size_b").alias("size"))
    own = hubs.select(F.col("hub").alias("set_id"), "hub", F.lit(0).cast("long").alias("away"), "rare", "size")
    ranked = members.unionByName(own).join(hubs.select("hub", "met"), "hub")
    chosen = ranked.groupBy("set_id").agg(F.max_by(F.struct("hub", "away", "rare", "size"), F.struct("met", "hub")).alias("chosen"))
    return checkpointed(chosen.select("set_id", "chosen.*"))


def _open_pairs(entries: DataFrame, key: str) -> DataFrame:
    """Pairs of sets of different components that share a key and may be similar enough.

    Sets outside a key's largest component meet all its sets; those inside need
    not meet each other, so large groups of copies cost no pairs. A pair is ruled
    out if the shingles that no other set has already keep it too far apart. Two
    sets compared with the same central set are judged by their distances to it
    as well: of what sets a set apart from the centre, the other can share all but
    the shingles of its own.
    """
    sizes = entries.groupBy(key, "component").count()
    largest = sizes.groupBy(key).agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    open_entries = entries.join(largest.filter("parts > 1"), key)
    few = open_entries.filter("component <> main").select(key, *[F.col(c).alias(f"few_{c}") for c in entries.columns if c != key])
    both = F.col("size") + F.col("few_size")
    alike = _near(both - 2 * F.least(F.col("size") - F.col("rare"), F.col("few_size") - F.col("few_rare")), both)
    if key == "hub":
        common = F.least(F.col("away") - F.col("rare"), F.col("few_away") - F.col("few_rare"))
        alike &= _near(F.col("away") + F.col("few_away") - 2 * F.greatest(common, F.lit(0)), both)
    else:
        alike &= F.coalesce(F.col("hub") != F.col("few_hub"), F.lit(True))
    few = bounded_broadcast(few) if key == "hub" else few
    met = open_entries.join(few, key).filter("component <> few_component AND (component = main OR set_id < few_set_id)").filter(alike)
    pair = [F.least("set_id", "few_set_id").alias("a"), F.greatest("set_id", "few_set_id").alias("b"), both.alias("sizes")]
    return met.select(*pair) if key == "hub" else met.select(*pair, F.least("matches", "few_matches").alias("asked"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest linked doc_id) for every document, then class_id and row_id.

    Two documents are linked when their sets of five-word shingles share at least
    75 % of their union; classes are the connected components. Documents with the
    same set are compared once. Null and empty texts have no shingles and are
    linked with nothing, so each is its own component. A doc_id that occurs in
    several rows gives a result for each row. Only doc_id and text are read.

    Groups of copies are first linked through central sets, then every remaining
    pair of different components that shares enough prefix shingles is compared,
    so no link between components is missed.
    """
    found = _sets(docs)
    candidates = found.filter("shingles IS NOT NULL")
    first_rows = checkpointed(candidates.groupBy("set_id").agg(F.min("row").alias("row")))
    sets = candidates.join(bounded_broadcast(first_rows.select("row")), "row", "left_semi").select("set_id", "part", "shingles")
    entries = _prefix_entries(sets)
    classes = first_rows.select(F.col("set_id").alias("node"), F.col("set_id").alias("component"))
    links = first_rows.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0)

    def grouped(rows: DataFrame) -> DataFrame:
        placed = rows.join(classes, rows.set_id == classes.node, "left")
        return placed.select(*[rows[c] for c in rows.columns], F.coalesce("component", "set_id").alias("component"))

    for round_ in range(STAR_ROUNDS):
        centre = F.struct("rare", "set_id") if round_ == 0 else F.struct(F.xxhash64("set_id", F.lit(round_)), "set_id")
        with small_batches(docs.sparkSession):  # each pair brings two whole sets
            measured = checkpointed(_measured(_enough(_star_pairs(grouped(entries), centre)), sets))
        if round_ == 0:
            around = _surroundings(measured)
        new = measured.filter(_near(F.col("apart"), F.col("size_a") + F.col("size_b"))).select("a", "b")
        if not new.isEmpty():
            links = links.unionByName(new)
            classes = connected(links)
    apart = _open_pairs(grouped(entries.join(around.select("set_id", "hub"), "set_id", "left")), "shingle")
    pairs = _enough(apart).unionByName(_open_pairs(grouped(around), "hub"))
    with small_batches(docs.sparkSession):
        new = checkpointed(_measured(pairs, sets).filter(_near(F.col("apart"), F.col("sizes"))).select("a", "b"))
    if not new.isEmpty():
        classes = connected(links.unionByName(new))
    own = found.select("doc_id", "row_id", "n_shingles", "set_id")
    placed = own.join(classes, own.set_id == classes.node, "left").withColumn("class", F.coalesce("component", "set_id"))
    least = placed.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    linked = F.col("n_shingles") > 0
    return placed.join(least, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.when(linked, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linked, F.col("class")).alias("class_id"),
        "row_id",
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest doc_id.

    Repeated rows count as copies. Texts without words are nobody's copy and stay,
    once for each doc_id. A column named ``row_id`` is not kept.
    """
    classes = near_duplicate_classes(docs)
    chosen = classes.groupBy(F.coalesce("class_id", "row_id")).agg(F.min(F.struct("doc_id", "row_id")).alias("kept"))
    marked = docs.withColumn("row_id", row_id())
    return marked.join(chosen.select("kept.row_id"), "row_id", "left_semi").dropDuplicates(["row_id"]).drop("row_id")
