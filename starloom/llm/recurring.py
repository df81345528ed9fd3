"""How many documents hold each hash, for hashes that recur, in a table of bounded size.

Tasks count their own hashes first, so a hash that a third of all documents hold
reaches the shuffle once per task. Hashes are dealt to buckets by their highest
bits; each bucket returns its part of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import small_batches
from starloom.llm.words import mix
from starloom.session import checkpointed

# A table has at most 2**25 one-byte counters, or as many bytes of single bits (32 MB); fewer for a small input.
TABLE_BITS = 25
# Counters or bits for each hash expected, so that few hashes share one.
ROOM = 8
FLAG_BITS = TABLE_BITS + 3
# Hashes a task holds before it hands on its counts.
HELD_HASHES = 500_000


def bucket_bits(df: DataFrame) -> int:
    """Bits for bucket numbers: at least four buckets for each shuffle partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(4, (4 * partitions - 1).bit_length()), TABLE_BITS - 4)


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after each hash's bucket number: half the size to move, and hardly ever equal for two hashes of a bucket."""
    return (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def recurring_flags(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int | None = None) -> np.ndarray:
    """One bit for each value of a hash's highest bits: whether such a hash occurs in two documents.

    ``hashes`` yields the distinct hashes of each document of a batch, joined in arrays;
    ``expected`` is about how many there are, and without it the table has its full size.
    """
    return _table(df, lambda batches: (x for batch in batches for x in hashes(batch)), _wide(expected, FLAG_BITS), flags=True)


def recurring_by_document(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], documents: int) -> np.ndarray:
    """How many of a document's hashes occur in another document too: counters up to 255, read by document key.

    ``hashes`` yields arrays of the documents' distinct hashes, and for each hash the
    ``document_keys`` entry of its document. The table is sized by the documents, not
    by their far more numerous hashes, so it stays sharp on large inputs. Documents
    that share a counter may be given too high a count, never too low a one.
    """
    bits = bucket_bits(df)

    def flush(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found = np.concatenate([h for h, _ in held])
        keys = (np.concatenate([k for _, k in held]) >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(found)
        found, keys = found[order], keys[order]
        new = np.concatenate([[True], found[1:] != found[:-1]])
        alone = new & np.concatenate([new[1:], [True]])
        # Hashes that recur here are settled; one of each goes on without a key, to be met by other tasks.
        known = np.array_split(keys[~alone], 2**bits)
        found, keys = found[new], np.where(alone, keys, 0).astype(np.uint32)[new]
        edges = np.searchsorted(found >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
        full = [b for b in range(2**bits) if edges[b] < edges[b + 1] or len(known[b])]
        short = _short(found, bits)
        payload = [short[edges[b] : edges[b + 1]].tobytes() + keys[edges[b] : edges[b + 1]].tobytes() for b in full]
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array(payload, pa.binary()), pa.array([known[b].tobytes() for b in full], pa.binary())], ["bucket", "payload", "known"]
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in hashes(batch):
                held.append(part)
                size += len(part[0])
                if size >= HELD_HASHES:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    def meet(table: pa.Table) -> np.ndarray:
        parts = [p.as_py() for p in table.column("payload")]
        found = np.concatenate([np.frombuffer(p, np.uint32, len(p) // 8) for p in parts])
        keys = np.concatenate([np.frombuffer(p, np.uint32, offset=len(p) // 8 * 4) for p in parts])
        order = np.argsort(found)
        found, keys = found[order], keys[order]
        same = found[1:] == found[:-1]
        again = (np.append(same, False) | np.append(False, same)[: len(found)]) & (keys > 0) if len(found) else np.zeros(0, bool)
        known = np.frombuffer(b"".join(table.column("known").to_pylist()), np.uint32)
        return np.concatenate([keys[again], known]).astype(np.uint64) << np.uint64(32)

    # Buckets meet and are counted by one function: two in a row would need two Python workers for each running task.
    dealt = df.mapInArrow(deal, "bucket int, payload binary, known binary").repartition("bucket").sortWithinPartitions("bucket")
    return _table(dealt, lambda batches: map(meet, _by_bucket(batches)), _wide(documents, TABLE_BITS), flags=False, least=1)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by bucket so that each table holds all rows of one bucket."""
    held, current = [], None
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and buckets[a] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = buckets[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def document_keys(row_ids: np.ndarray) -> np.ndarray:
    """Keys of documents for ``recurring_by_document``; none is 0 in its upper half."""
    return mix(row_ids.view(np.uint64)) | np.uint64(1 << 32)


def recurrences(sets: DataFrame) -> DataFrame:
    """Rows (part, bucket, counts): how many sets hold each distinct hash of a part, up to 255, and 0 if only one does.

    ``sets`` has binary ``shingles`` and the ``part`` each set belongs to. Counts stand in the order of the
    hashes, bucket by bucket, so they can be laid beside the sets of their part again. The rare
    hashes that look alike within a bucket share one count, never too low for either.
    """
    bits = bucket_bits(sets)

    def deal(table: pa.Table) -> pa.Table:
        found, counts = np.unique(joined_hashes(table.column("shingles")), return_counts=True)
        edges = np.searchsorted(found >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
        counts = np.minimum(counts, 255).astype(np.uint8)
        full = np.flatnonzero(np.diff(edges))
        short = _short(found, bits)
        payload = [short[edges[b] : edges[b + 1]].tobytes() + counts[edges[b] : edges[b + 1]].tobytes() for b in full]
        part = table.column("part")[0].as_py()
        return pa.table({"part": pa.array([part] * len(full), pa.int64()), "bucket": pa.array(full.astype(np.int32)), "payload": pa.array(payload, pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        parts = [p.as_py() for p in table.column("payload")]
        found = np.concatenate([np.frombuffer(p, np.uint32, len(p) // 5) for p in parts])
        counts = np.concatenate([np.frombuffer(p, np.uint8, offset=len(p) // 5 * 4) for p in parts]).astype(np.int64)
        _, place = np.unique(found, return_inverse=True)
        totals = np.minimum(np.bincount(place, counts), 255)
        totals = np.where(totals > 1, totals, 0).astype(np.uint8)[place]
        ends = np.cumsum([len(p) // 5 for p in parts])
        rows = [totals[end - len(p) // 5 : end].tobytes() for p, end in zip(parts, ends)]
        return pa.table({"part": table.column("part"), "bucket": table.column("bucket"), "counts": pa.array(rows, pa.binary())})

    dealt = sets.groupBy("part").applyInArrow(deal, "part long, bucket int, payload binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "part long, bucket int, counts binary")


def joined_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _wide(expected: int | None, most: int) -> int:
    return most if expected is None else min(max((ROOM * expected).bit_length(), 16), most)


def _table(df: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], wide: int, flags: bool, least: int = 2) -> np.ndarray:
    bits = min(bucket_bits(df), wide - 4)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        edges = np.searchsorted(found >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
        counts = np.minimum(counts, 255).astype(np.uint8)
        full = np.flatnonzero(np.diff(edges))
        payload = [found[edges[b] : edges[b + 1]].tobytes() + counts[edges[b] : edges[b + 1]].tobytes() for b in full]
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(payload, pa.binary())], ["bucket", "payload"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in hashes(batches):
            held.append(part)
            size += len(part)
            if size >= HELD_HASHES:
                yield flush(held)
                held, size = [], 0
        if size:
            yield flush(held)

    def merge(table: pa.Table) -> pa.Table:
        parts = [p.as_py() for p in table.column("payload")]
        found = np.concatenate([np.frombuffer(p, np.uint64, len(p) // 9) for p in parts])
        counts = np.concatenate([np.frombuffer(p, np.uint8, offset=len(p) // 9 * 8) for p in parts])
        order = np.argsort(found)
        found, counts = found[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        totals = np.add.reduceat(counts, starts)
        again = totals >= least
        slot = (found[starts][again] >> np.uint64(64 - wide)).astype(np.int64) & (2 ** (wide - bits) - 1)
        counters = np.zeros(2 ** (wide - bits), np.uint8)
        np.maximum.at(counters, slot, np.minimum(totals[again], 255).astype(np.uint8))
        counters = np.packbits(counters > 0) if flags else counters
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "counters": pa.array([counters.tobytes()], pa.binary())})

    merged = df.mapInArrow(count, "bucket int, payload binary").groupBy("bucket").applyInArrow(merge, "bucket int, counters binary")
    result = np.zeros((2**bits, 2 ** (wide - bits - (3 if flags else 0))), np.uint8)
    with small_batches(df.sparkSession):
        for row in checkpointed(merged).toLocalIterator():
            result[row["bucket"]] = np.frombuffer(row["counters"], np.uint8)
    return result.ravel()


def recurs(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur in two documents; never False for one that does."""
    at = (hashes >> np.uint64(64 - (8 * len(flags) - 1).bit_length())).astype(np.int64)
    return (flags[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def look_up(counters: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return counters[(hashes >> np.uint64(64 - (len(counters) - 1).bit_length())).astype(np.int64)]
