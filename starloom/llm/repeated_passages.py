"""Removing passages that documents repeat from each other.

A passage is a window of 13 words. Recurring five-word phrases are found first,
one at least inside every recurring window. For each shard of documents these
phrases become an Aho-Corasick automaton, and the shard's texts stream through it
to locate every occurrence. Only windows around an occurrence are then compared
between documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.recurring import bucket_bits, recurring_flags, recurs
from starloom.llm.words import Words, hash_words, text_chunks

WINDOW_WORDS, PHRASE_WORDS = 13, 5
# Words whose windows a task gathers before it hands them on.
HELD_WORDS = 3_000_000


def _anchors(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the phrase inside it with the lowest hash: distinct hash per text, and its first word."""
    phrases, at = w.windows(PHRASE_WORDS)
    _, starts = w.windows(WINDOW_WORDS)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.searchsorted(at, starts)
    steps = WINDOW_WORDS - PHRASE_WORDS + 1
    around = np.lib.stride_tricks.sliding_window_view(phrases, steps)[first]
    chosen = np.unique(first + around.argmin(axis=1))
    text = np.searchsorted(w.first, at[chosen], side="right") - 1
    order = np.lexsort((phrases[chosen], text))
    h, t = phrases[chosen][order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return h[new], at[chosen][order][new]


def _candidates(w: Words, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each window that holds a recurring phrase."""
    hashes, at = _anchors(w)
    known = recurs(flags, hashes)
    _, one = np.unique(hashes[known], return_index=True)
    starts = at[known][one]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for a in starts:
        phrase = b" ".join(w.data[w.start[a] : w.end[a + PHRASE_WORDS - 1]].tobytes().split())
        automaton.add_word(f" {phrase.decode('latin-1')} ")
    automaton.make_automaton()
    change = np.zeros(len(w.hashes) + 1, np.int64)
    for a, b in zip(w.first, w.first[1:]):
        if b - a < WINDOW_WORDS:
            continue
        words = w.data[w.start[a] : w.end[b - 1]].tobytes().split()
        text = f" {b' '.join(words).decode('latin-1')} "
        ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
        if len(ends):
            last = a + np.searchsorted(np.cumsum(w.end[a:b] - w.start[a:b] + 1), ends)
            np.add.at(change, np.maximum(last - WINDOW_WORDS + 1, a), 1)
            np.add.at(change, last - PHRASE_WORDS + 2, -1)
    near = np.cumsum(change[:-1]) > 0
    windows, at = w.windows(WINDOW_WORDS)
    return windows[near[at]], at[near[at]]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word of a window whose word sequence also starts in a document with a smaller doc_id.

    Words are compared as they stand; windows are judged on the input, not on what
    is left. Result, one row per input row: doc_id, n_words, n_removed and
    kept_text, the remaining words joined by single spaces. Null texts have no
    words. Documents with the same doc_id do not remove each other's text, and
    rows without doc_id neither lose words nor cause removals. Other columns are
    ignored; doc_id must be a whole number.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_chunks(batch.column(0)):
            yield _anchors(hash_words(texts))[0]

    shared = docs.sparkSession.sparkContext.broadcast(recurring_flags(rows.select("text"), anchors))
    bits = bucket_bits(docs) - 2
    names = ["bucket", "run", "hashes", "docs", "words", "texts"]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task run again after a loss must name its runs as before.
        runs = (f"{TaskContext.get().partitionId()}-{i}" for i in count())
        held, texts_held, ids_held, size = [], [], [], 0
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column("text")):
                w = hash_words(texts)
                ids = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                hashes, starts = _candidates(w, shared.value)
                doc = np.searchsorted(w.first, starts, side="right") - 1
                named = ids.is_valid().to_numpy(zero_copy_only=False)[doc]
                held.append((hashes[named], ids.fill_null(0).to_numpy()[doc][named], (starts[named] + size).astype(np.uint32)))
                texts_held.append(texts)
                ids_held.append(ids)
                size += len(w.hashes)
                if size >= HELD_WORDS:
                    yield from _deal(next(runs), held, ids_held, texts_held, bits, names)
                    held, texts_held, ids_held, size = [], [], [], 0
        if held:
            yield from _deal(next(runs), held, ids_held, texts_held, bits, names)

    dealt = rows.mapInArrow(locate, "bucket long, run string, hashes binary, docs binary, words binary, texts binary")
    judged = dealt.groupBy("bucket").applyInArrow(_later_windows, "run string, words binary, texts binary")
    return judged.groupBy("run").applyInArrow(_cut_out, "doc_id long, n_words long, n_removed long, kept_text string")


def _deal(run: str, held: list, ids: list, texts: list, bits: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """A run's windows by bucket, and its texts in one compressed row that travels with any bucket."""
    hashes, docs, words = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(hashes)
    edges = np.searchsorted(hashes[order] >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    columns = [pa.array([x[order][edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary()) for x in (hashes, docs, words)]
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array([run] * len(full), pa.string()), *columns, pa.nulls(len(full), pa.binary())], names)
    sink = pa.BufferOutputStream()
    table = pa.table({"doc_id": pa.chunked_array(ids), "text": pa.chunked_array(texts)})
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    empty = pa.array([b""], pa.binary())
    bucket = zlib.crc32(run.encode()) % 2**bits
    yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([run]), empty, empty, empty, pa.array([sink.getvalue().to_pybytes()], pa.binary())], names)


def _later_windows(table: pa.Table) -> pa.Table:
    """Of one bucket's windows, those that a document with a smaller doc_id has too."""
    hashes, docs, words = (
        [np.frombuffer(x, kind) for x in table.column(name).to_pylist()] for name, kind in (("hashes", np.uint64), ("docs", np.int64), ("words", np.uint32))
    )
    row = np.repeat(np.arange(len(table)), [len(x) for x in hashes])
    hashes, docs, words = np.concatenate(hashes), np.concatenate(docs), np.concatenate(words)
    order = np.lexsort((docs, hashes))
    starts = np.ones(len(order), bool)
    starts[1:] = hashes[order][1:] != hashes[order][:-1]
    least = docs[order][starts][np.cumsum(starts) - 1] if len(order) else docs
    later = order[docs[order] > least]
    later = later[np.lexsort((words[later], row[later]))]
    edges = np.searchsorted(row[later], np.arange(len(table) + 1))
    packed = [words[later[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
    found = pa.table([table.column("run"), pa.array(packed, pa.binary()), table.column("texts")], names=["run", "words", "texts"])
    return found.filter(pa.array([bool(p) or t.is_valid for p, t in zip(packed, table.column("texts"))]))


def _cut_out(table: pa.Table) -> pa.Table:
    """Cut the covered words out of a run's texts."""
    starts = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint32).astype(np.int64)
    whole = next(x for x in table.column("texts").to_pylist() if x is not None)
    docs = pa.ipc.open_stream(whole).read_all()
    texts = [(t or "").encode().split() for t in docs.column("text").to_pylist()]
    first = np.cumsum([0, *map(len, texts)])
    change = np.bincount(starts, minlength=first[-1] + 1) - np.bincount(np.minimum(starts + WINDOW_WORDS, first[-1]), minlength=first[-1] + 1)
    kept = np.cumsum(change)[: first[-1]] == 0
    sizes = np.diff(first)
    left = np.concatenate([[0], np.cumsum(kept)])
    return pa.table({
        "doc_id": docs.column("doc_id"),
        "n_words": sizes,
        "n_removed": sizes - (left[first[1:]] - left[first[:-1]]),
        "kept_text": pa.array([b" ".join(compress(t, kept[a:])).decode() for t, a in zip(texts, first)], pa.string()),
    })
