"""Language-model scores of texts by deleted interpolation of n-gram estimates.

A word's probability after the previous one mixes three estimates: the pair's
share of the context's count, the word's share of all words, and one even share
for every known word. How they are mixed depends on how often the context was
seen; the weights are learned by expectation-maximisation on counts from which
the scored occurrence itself is held out.

Tokens stay with their documents. A run of documents asks for the counts of its
distinct words and word pairs; these meet those of other runs in buckets by hash,
and the totals return to the run. So a bucket gets a word once from each run,
however often it occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import small_batches
from starloom.llm.words import hash_words, mix, text_chunks
from starloom.session import new_work_dir

END = mix(np.array([3], np.uint64))[0]
# Documents and tokens that a task gathers before it hands them on.
HELD_DOCS, HELD_TOKENS = 30_000, 2_000_000
EM_STEPS = 100
_BINS_PER_OCTAVE = 4
_NO_ID = -(2**63)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of documents as (doc ids, learned from?, tokens per document, tokens); an end follows each text."""
    held, docs, size = [], 0, 0
    for batch in batches:
        at = 0
        for texts in text_chunks(batch.column("text")):
            w = hash_words(texts, lower=True)
            tokens = np.insert(w.hashes, w.first[1:], END)
            part = batch.slice(at, len(texts))
            held.append((part.column("doc_id").fill_null(_NO_ID).to_numpy(), part.column("learn").to_numpy(zero_copy_only=False), np.diff(w.first) + 1, tokens))
            at, docs, size = at + len(texts), docs + len(texts), size + len(tokens)
            if docs >= HELD_DOCS or size >= HELD_TOKENS:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, docs, size = [], 0, 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _bits(df: DataFrame) -> int:
    """Bits for bucket numbers: at least four buckets for each shuffle partition, so that one is small against a task's memory."""
    return (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def _cut(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes."""
    return np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, first bytes of all values first."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(np.frombuffer(raw, np.uint8).reshape(width, size // width).T.tobytes(), kind)


def _pairs(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (word, word before) of a run, as two arrays; the order that sorts its tokens by pair, and where each pair begins in it.

    The end of a text stands before the first word of the next; the run's last end stands before its first word.
    """
    key = word.astype(np.int64)
    key <<= 32
    key |= np.roll(word, 1)
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    new = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=new[1:])
    start = np.flatnonzero(new)
    key = key[start]
    return key >> 32, key & 0xFFFFFFFF, order, start


def _pair_hashes(vocabulary: np.ndarray, word: np.ndarray, before: np.ndarray) -> np.ndarray:
    """56-bit hashes of word pairs: the lowest byte is zero, so it takes no room when packed."""
    return mix(mix(vocabulary)[before] + vocabulary[word]) & np.uint64(2**64 - 256)


def ask_counts(rows: DataFrame) -> DataFrame:
    """For each run and bucket, the run's distinct words and pairs with their counts in learned texts; the run itself travels with one of them."""
    bits = _bits(rows)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (ids, learned, sizes, tokens) in enumerate(_held(batches)):
            run = f"{TaskContext.get().partitionId()}-{i}"  # a task run again after a loss must name its runs as before
            vocabulary, word = np.unique(tokens, return_inverse=True)
            taught = np.repeat(learned, sizes)
            of_pair, before, order, start = _pairs(word)
            hashes = _pair_hashes(vocabulary, of_pair, before)
            by = np.argsort(hashes)
            asked = (
                (vocabulary, np.bincount(word, taught).astype(np.uint32)),
                (hashes[by], np.add.reduceat(taught[order], start, dtype=np.uint32)[by]),
            )
            edges = [_cut(found, bits) for found, _ in asked]
            home = zlib.crc32(run.encode()) % 2**bits
            full = sorted({home, *np.flatnonzero(np.diff(edges[0]) + np.diff(edges[1])).tolist()})
            keys = [[_pack(x[e[b] : e[b + 1]]) for e, pair in zip(edges, asked) for x in pair] for b in full]
            own = [[_pack(x) for x in (ids, learned, sizes, word.astype(np.uint32), vocabulary)] if b == home else None for b in full]
            kind = pa.list_(pa.binary())
            columns = [pa.array(full, pa.int64()), pa.array([run] * len(full)), pa.array(keys, kind), pa.array(own, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "run", "keys", "own"])

    return rows.mapInArrow(ask, "bucket long, run string, keys array<binary>, own array<binary>")


def _answer(table: pa.Table) -> pa.Table:
    """Totals over all runs for the words and pairs of a bucket, in the order each run asked."""
    keys, answers, known = table.column("keys").to_pylist(), [], 0
    for at in (2, 0):
        found = [_unpack(k[at], np.uint64) for k in keys]
        distinct, where = np.unique(np.concatenate(found), return_inverse=True)
        total = np.bincount(where, np.concatenate([_unpack(k[at + 1], np.uint32) for k in keys]), len(distinct)).astype(np.int64)
        edges = np.cumsum([0, *map(len, found)])
        answers.append([_pack(total[where[a:b]]) for a, b in zip(edges, edges[1:])])
        known = int(np.count_nonzero(total))  # of the words, which come last
    pairs, words = answers
    return pa.table({
        "run": table.column("run"), "bucket": table.column("bucket"), "words": pa.array(words, pa.binary()), "pairs": pa.array(pairs, pa.binary()),
        "own": table.column("own"), "known": [known, *[0] * (len(keys) - 1)],
    })


def _attach(table: pa.Table) -> pa.Table:
    """A run with the totals of its words and pairs, and how often it has learned tokens of each frequency."""
    table = table.sort_by("bucket")
    ids, learned, sizes, word, vocabulary = next(x for x in table.column("own").to_pylist() if x is not None)
    of_word, totals = (np.concatenate([_unpack(x, np.int64) for x in table.column(c).to_pylist()]) for c in ("words", "pairs"))
    taught = np.repeat(_unpack(learned, np.bool_), _unpack(sizes, np.int64))
    mine, before, order, start = _pairs(_unpack(word, np.uint32))
    of_pair = np.empty(len(mine), np.int64)
    of_pair[np.argsort(_pair_hashes(_unpack(vocabulary, np.uint64), mine, before))] = totals
    times = np.add.reduceat(taught[order], start, dtype=np.int64)
    seen = np.flatnonzero(times)
    n, context, alone = of_pair[seen], of_word[before[seen]], of_word[mine[seen]]
    with np.errstate(divide="ignore"):
        shares = -np.log2((n - 1) / np.maximum(context - 1, 1)), np.log2(alone - 1)  # the occurrence itself is held out
    after, alone = (np.where(np.isfinite(x), np.round(x * _BINS_PER_OCTAVE) + 1, 0).astype(np.int64) for x in shares)
    kinds, where = np.unique(_octave(context) << 20 | after << 10 | alone, return_inverse=True)
    return pa.table({
        "run": pa.array([[ids, sizes, word, _pack(of_word), _pack(of_pair)]], pa.list_(pa.binary())),
        "kinds": pa.array([kinds], pa.list_(pa.int64())), "times": pa.array([np.bincount(where, times[seen], len(kinds)).astype(np.int64)], pa.list_(pa.int64())),
        "taught": [int(taught.sum())], "known": [sum(table.column("known").to_pylist())],
    })


def _octave(counts: np.ndarray) -> np.ndarray:
    """The frequency bucket of a context: contexts seen about equally often share weights."""
    return np.ceil(np.log2(counts + 1.0)).astype(np.int64)


def _learn_weights(runs: DataFrame, total: int, distinct: int) -> np.ndarray:
    """Mixture weights for each frequency bucket."""
    pairs = runs.select(F.explode(F.arrays_zip("kinds", "times")).alias("x"))
    seen = pairs.groupBy(F.col("x.kinds").alias("kind")).agg(F.sum("x.times").alias("n")).toArrow()
    kind, n = seen.column("kind").to_numpy(), seen.column("n").to_numpy()
    octave, after, alone = kind >> 20, (kind >> 10 & 1023) - 1, (kind & 1023) - 1
    weights = np.tile([0.0, 0.5, 0.5], (66, 1))
    p = np.stack([
        np.where(after < 0, 0.0, 2.0 ** (-after / _BINS_PER_OCTAVE)),
        np.where(alone < 0, 0.0, 2.0 ** (alone / _BINS_PER_OCTAVE) / max(total - 1, 1)),
        np.full(len(n), 1 / (distinct + 1)),
    ], axis=1)
    for b in set(octave.tolist()):
        mine, w = octave == b, np.full(3, 1 / 3)
        for _ in range(EM_STEPS):
            share = p[mine] * w
            w = (share / share.sum(axis=1, keepdims=True) * n[mine, None]).sum(axis=0) / n[mine].sum()
        weights[b] = np.maximum(w, [0, 1e-9, 1e-9])
        weights[b] /= weights[b].sum()
    return weights


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """Score every document with a model of the documents for which column ``learn`` is true.

    Tokens are the words, with A to Z lower-cased, and one end per text; a null
    text is empty and has only its end. Result, one row per input row: doc_id,
    n_tokens, n_known (tokens seen in learning), train_tokens, base_score (log10
    probability under add-one word counts) and score (log10 probability under the
    model). Other columns are ignored; doc_id must be a whole number or null.
    With nothing to learn from, all tokens have the same probability.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    answered = ask_counts(rows).groupBy("bucket").applyInArrow(_answer, "run string, bucket long, words binary, pairs binary, own array<binary>, known long")
    attached = answered.groupBy("run").applyInArrow(_attach, "run array<binary>, kinds array<long>, times array<long>, taught long, known long")
    stored = new_work_dir(docs.sparkSession, "scoring")
    with small_batches(docs.sparkSession):
        attached.write.parquet(stored)
    runs = docs.sparkSession.read.schema(attached.schema).parquet(stored)
    total, distinct = (int(x or 0) for x in runs.agg(F.sum("taught"), F.sum("known")).first())
    weights = _learn_weights(runs, total, distinct)

    def score_run(ids: np.ndarray, sizes: np.ndarray, word: np.ndarray, of_word: np.ndarray, of_pair: np.ndarray) -> pa.RecordBatch:
        mine, before, order, start = _pairs(word)
        doc, times = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order], np.diff(np.append(start, len(order)))
        del order, start
        add = lambda of_each: np.bincount(doc, np.repeat(of_each, times), len(ids))
        alone = of_word[mine]
        known, base = add(alone > 0), add(np.log10((alone + 1) / (total + distinct + 1)))
        of_context = of_word[before]
        octave = _octave(of_context)
        p = weights[octave, 0] * of_pair / np.maximum(of_context, 1)
        p += weights[octave, 1] * alone / max(total, 1)
        p += weights[octave, 2] / (distinct + 1)
        columns = [pa.array(ids, mask=ids == _NO_ID), sizes, known.astype(np.int64), np.full(len(ids), total), base, add(np.log10(p))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for batch in batches for r in batch.column("run")):
            yield score_run(*map(_unpack, run.as_py(), (np.int64, np.int64, np.uint32, np.int64, np.int64)))

    return runs.select("run").mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
