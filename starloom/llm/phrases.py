"""Document fingerprints from Lempel-Ziv phrases: texts that compress alike have like fingerprints.

A text is cut into phrases as a compressor would: each phrase is the shortest run
of characters not yet in the text's own dictionary. The hashes of its phrases
fall into a fixed number of bins, and the fingerprint keeps the smallest of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Bins of a fingerprint; each is written as four hex digits.
BINS = 128
_NO_HASH = np.uint64(2**64 - 1)
_NO_ID = -(2**63)
# Characters of edited text that a task gathers before it hands them on.
HELD_LETTERS = 4_000_000


def cut_phrases(text: str, known: set[str], begun: str = "") -> tuple[list[str], str]:
    """Cut a text into phrases not in ``known``, which grows by them; returns them and the unfinished last one.

    ``begun`` is what an earlier call left unfinished, so a text may come in parts.
    """
    found = []
    for letter in text:
        begun += letter
        if begun not in known:
            known.add(begun)
            found.append(begun)
            begun = ""
    return found, begun


def smallest_hashes(phrases: list[str]) -> np.ndarray:
    """The smallest phrase hash of each bin."""
    hashes = np.array([xxh3_64_intdigest(p) for p in phrases], np.uint64)
    smallest = np.full(BINS, _NO_HASH)
    np.minimum.at(smallest, (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    return smallest


def signature(smallest: np.ndarray) -> np.ndarray:
    """Sixteen bits of each bin's smallest hash that don't decide which is smallest; 0 for a bin without phrases."""
    low = (smallest // np.uint64(BINS) % np.uint64(2**16 - 1)).astype(np.uint16) + np.uint16(1)
    return np.where(smallest == _NO_HASH, np.uint16(0), low)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the phrases of two texts that both have; 1 for two texts without phrases."""
    filled = (a > 0) | (b > 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def _written(bins: np.ndarray) -> str:
    return bins.astype(">u2").tobytes().hex()


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([_written(signature(smallest_hashes(cut_phrases(t or "", set())[0]))) for t in texts.to_pylist()], pa.string())


def _likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    bins = [[None if x is None else np.frombuffer(bytes.fromhex(x), ">u2") for x in side.to_pylist()] for side in (a, b)]
    return pa.array([None if x is None or y is None else likeness(x, y) for x, y in zip(*bins)], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text as 512 hex digits, equal for equal texts; a null text counts as empty."""
    return F.arrow_udf(_fingerprints, "string")(text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is."""
    return F.arrow_udf(_likenesses, "double")(a, b)


def _in_runs(docs: DataFrame) -> DataFrame:
    """Rows dealt to runs of rising doc_id, each in order; the first row of a run also ends the run before, as its ``guest``.

    The first row of all ends the last run. Runs hold about equally many rows, and
    only their edges and first ids pass through the driver.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(_NO_ID)))
    edges = np.unique(np.array(rows.agg(F.percentile_approx("key", [i / runs for i in range(1, runs + 1)], 100 * runs)).first()[0] or [], np.int64))
    run = F.arrow_udf(lambda key: pa.array(np.searchsorted(edges, key.to_numpy())), "long")
    first = sorted(tuple(r) for r in rows.groupBy(run("key").alias("run")).agg(F.min("key")).collect())
    ends = {key: first[i - 1][0] for i, (_, key) in enumerate(first)}

    def places(keys: pa.Array) -> pa.Array:
        own = np.searchsorted(edges, keys.to_numpy()).tolist()
        return pa.array([[{"run": r, "guest": False}, *([{"run": ends[k], "guest": True}] if k in ends else [])] for r, k in zip(own, keys.to_pylist())],
                        pa.list_(pa.struct([("run", pa.int64()), ("guest", pa.bool_())])))

    placed = rows.select("*", F.inline(F.arrow_udf(places, "array<struct<run: long, guest: boolean>>")("key")))
    return placed.repartition(runs, "run").sortWithinPartitions("run", "guest", "key", "text").select("run", "guest", "doc_id", "text")


class _Row:
    """A document's phrases up to its last quarter, from where an edited copy goes on, and its whole fingerprint."""

    def __init__(self, doc_id: int | None, text: str) -> None:
        self.doc_id, self.text, self.replaced = doc_id, text, len(text) // 4
        self.known: set[str] = set()
        head, self.begun = cut_phrases(text[: len(text) - self.replaced], self.known)
        tail, _ = cut_phrases(text[len(text) - self.replaced :], self.known, self.begun)
        self.known.difference_update(tail)
        self.head = smallest_hashes(head)
        self.bins = signature(np.minimum(self.head, smallest_hashes(tail)))

    def compared(self, following: _Row) -> tuple:
        new = following.text[: self.replaced]
        edited = signature(np.minimum(self.head, smallest_hashes(cut_phrases(new, self.known, self.begun)[0])))
        text = self.text[: len(self.text) - self.replaced] + new
        return self.doc_id, len(self.text), text, _written(self.bins), _written(edited), likeness(self.bins, edited), likeness(self.bins, following.bins)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited copy of a document from another document.

    The edited copy has the last quarter of the characters replaced by the first as
    many of the next document by doc_id (all, if it is shorter); after the last
    document comes the first. Result, one row per input row: doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next (the
    likeness to the edited copy and to the next document).

    Null texts count as empty. A null doc_id comes first; rows with the same doc_id
    follow each other by text. Whole texts of any length are read, in time about
    proportional to their length. An empty table gives an empty result. Only doc_id,
    a whole number or null, and text are read.
    """
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, out, letters = None, [], 0
        for batch_ in batches:
            for guest, doc_id, text in zip(*[batch_.column(c) for c in ("guest", "doc_id", "text")]):
                if guest.as_py() and last is None:
                    continue  # a further row with the id of the first guest
                row = _Row(doc_id.as_py(), text.as_py())
                if last is not None:
                    out.append(last.compared(row))
                    letters += len(last.text)
                last = None if guest.as_py() else row
                if letters >= HELD_LETTERS:
                    yield batch(out)
                    out, letters = [], 0
        if out:
            yield batch(out)

    return _in_runs(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
