"""Which tokens of two tokenizers stand for the same bytes, and in how many documents each pair meets.

Both tokenizers cut a text into byte ranges. Where both end a token, the text is
cut into groups; tokens of one group are linked. For every linked pair of token
ids a run of documents writes a compressed bitmap of the documents that hold it,
and further bitmaps (planes) for the binary digits of how often they hold it.
Counting the bits of all runs gives the corpus-wide counts; these return to the
runs, where the same bitmaps hand each document its scores.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.batches import small_batches
from starloom.llm.words import text_chunks
from starloom.session import new_work_dir

# Token ids take 20 bits of a pair's key; a document's place in its run takes 14.
ID_BITS, PLACE_BITS = 20, 14
# Documents and words that a task gathers before it writes their bitmaps.
HELD_DOCS, HELD_WORDS = 2**PLACE_BITS, 1_000_000
PART_DOCS = 2**12
# Distinct words whose tokens a task remembers from run to run.
KNOWN_WORDS = 200_000
# New words that are encoded together.
WORDS_AT_ONCE = 5_000
# No token of either tokenizer reaches over a single space between two other characters.
_WORD_EDGE = re.compile(r"(?<=\S)(?= \S)")

_DOCUMENT = "place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_ROWS = f"run string, pair long, plane int, n long, bitmap binary, document struct<{_DOCUMENT}>"


@dataclass(frozen=True)
class TokenizerFiles:
    """A byte-level BPE in the tokenizers library's JSON form (A) and a sentencepiece model that adds a leading space (B)."""

    byte_bpe: str
    pieces: bytes

    @classmethod
    def read(cls, byte_bpe: str, pieces: str) -> TokenizerFiles:
        with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    @classmethod
    def from_folder(cls, folder: str | None = None) -> TokenizerFiles:
        """The public vocabularies in a folder, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        return cls.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: printable bytes as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _load(files: TokenizerFiles) -> tuple[Tokenizer, SentencePieceProcessor, list[bytes], list[bytes]]:
    """Both tokenizers, with the bytes of each of their tokens."""
    a, b = Tokenizer.from_str(files.byte_bpe), SentencePieceProcessor(model_proto=files.pieces)
    a.encode_special_tokens = True  # their strings in a text are ordinary text
    letters, special = _byte_letters(), {i: t.content for i, t in a.get_added_tokens_decoder().items()}
    of_a = [b""] * (max(a.get_vocab().values()) + 1)
    for token, i in a.get_vocab().items():
        of_a[i] = token.encode() if i in special else bytes(letters[c] for c in token)
    of_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    return a, b, of_a, of_b


class _Words:
    """The aligned tokens of every distinct word seen, numbered by first sight.

    A word is a space with all up to the next single space between two other
    characters. A text's tokens are those of its words in turn, so each distinct
    word is encoded once, many of them joined to one text.
    """

    def __init__(self, files: TokenizerFiles) -> None:
        self.a, self.b, self.bytes_a, self.bytes_b = _load(files)
        self.sizes = [np.array([len(x) for x in side], np.int64) for side in (self.bytes_a, self.bytes_b)]
        self.code: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = array("q")  # tokens of A, of B, groups and links of each word
        self.first, self.pairs = array("q", [0]), array("q")

    def learn(self, words: list[str]) -> None:
        """Encode new words and align their tokens; a word that either tokenizer does not give back gets no groups."""
        if len(words) > 1 and any(w[-1].isspace() for w in words):
            for some in ([w for w in words if not w[-1].isspace()], *[[w] for w in words if w[-1].isspace()]):
                self.learn(some)
            return
        if not words:
            return
        text = "".join(words)
        a, b = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:], num_threads=1)
        whole = text.encode()
        if b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b]):
            self._align(words, np.array(a), np.array(b))
        elif len(words) > 1:
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
        else:
            self._keep(words, [None], np.zeros((1, 4), np.int64), np.empty(0, np.int64))

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        ends_a, ends_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        last = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in words]))
        of_group = np.searchsorted(last, np.arange(len(ends)))
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)
        width = n_b[of_a]
        partner = np.repeat((np.cumsum(n_b) - n_b)[of_a] - np.cumsum(width) + width, width) + np.arange(width.sum())
        per_word = [np.bincount(of_group, n, len(words)).astype(np.int64) for n in (n_a, n_b, np.ones(len(ends)), n_a * n_b)]
        # Each token's number, then what follows it: a comma within a side, a bar between sides, a semicolon between groups.
        after_a = np.where(np.diff(of_a, append=-1) != 0, "|", ",")
        after_b = np.where(np.diff(of_b, append=-1) != 0, ";", ",")
        after_b[np.cumsum(n_b)[last] - 1] = "\n"
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        written = np.empty((len(order), 2), object)
        written[:, 0] = list(map(str, np.concatenate([a, b])[order].tolist()))
        written[:, 1] = np.concatenate([after_a, after_b])[order]
        self._keep(words, "".join(written.ravel().tolist()).split("\n")[:-1], np.stack(per_word, axis=1), np.repeat(a, width) << ID_BITS | b[partner])

    def _keep(self, words: list[str], groups: list[str | None], counts: np.ndarray, pairs: np.ndarray) -> None:
        self.code.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups.extend(groups)
        self.first.frombytes((len(self.pairs) + counts[:, 3].cumsum()).tobytes())
        self.counts.frombytes(counts.tobytes())
        self.pairs.frombytes(pairs.tobytes())

    def texts(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The words of each text by number; none if either tokenizer does not give back the text's bytes."""
        split = [_WORD_EDGE.split(f" {t}") if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.code]
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[i : i + WORDS_AT_ONCE])
        for text, words in zip(texts, split):
            codes = [self.code[w] for w in words]
            if any(self.groups[c] is None for c in set(codes)):
                if f" {text}" not in self.code:
                    self.learn([f" {text}"])
                codes = [self.code[f" {text}"]]
                codes = codes if self.groups[codes[0]] is not None else []
            yield codes


def _bitmaps(owner: np.ndarray, place: np.ndarray, owners: int, places: int) -> pa.Array:
    """A compressed bitmap of places for each owner; owners must come in rising order.

    A bitmap with few bits is the list of their places, in two bytes each; others are one bit a place.
    """
    count, width = np.bincount(owner, minlength=owners), -(-places // 8)
    dense = 2 * count >= width
    size = np.where(dense, width, 2 * count)
    start = np.cumsum(size) - size
    data = np.zeros(int(size.sum()), np.uint8)
    rank = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    listed = ~dense[owner]
    at = start[owner[listed]] + 2 * rank[listed]
    data[at], data[at + 1] = place[listed] & 255, place[listed] >> 8
    mapped = ~listed
    np.bitwise_or.at(data, start[owner[mapped]] + (place[mapped] >> 3), (1 << (place[mapped] & 7)).astype(np.uint8))
    offsets = np.append(start, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), owners, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _members(bitmaps: list[bytes], places: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The set bits of many bitmaps as (which bitmap, place), in parts."""
    size, width = np.array([len(x) for x in bitmaps], np.int64), -(-places // 8)
    listed = np.flatnonzero(size < width)
    yield np.repeat(listed, size[listed] // 2), np.frombuffer(b"".join([bitmaps[i] for i in listed]), "<u2").astype(np.int64)
    mapped = np.flatnonzero(size == width)
    for part in np.array_split(mapped, len(mapped) // 256 + 1):
        rows = np.frombuffer(b"".join([bitmaps[i] for i in part]), np.uint8).reshape(-1, width)
        which, place = np.nonzero(np.unpackbits(rows, axis=1, bitorder="little"))
        yield part[which], place


def _pair_places(codes: np.ndarray, places: np.ndarray, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair and each document that holds it, in this order: pair, place of the document, and links."""
    first, pairs = (np.frombuffer(x, np.int64) for x in (words.first, words.pairs))
    key, n = np.unique(places << 32 | codes, return_counts=True)
    place, code = key >> 32, key & 0xFFFFFFFF
    width = first[code + 1] - first[code]
    at = np.repeat(first[code] - np.cumsum(width) + width, width) + np.arange(width.sum())
    key, links = pairs[at] << PLACE_BITS | np.repeat(place, width), np.repeat(n, width)
    order = np.argsort(key)
    key, links = key[order], links[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    key = key[new]
    return key >> PLACE_BITS, key & (2**PLACE_BITS - 1), np.add.reduceat(links, new) if len(new) else links


def _run_rows(run: str, ids: list, found: list[np.ndarray], groups: list[str], words: _Words) -> Iterator[pa.RecordBatch]:
    """The documents of a run, then a row for each bitmap: plane -1 has the documents that hold a pair, plane k those with digit k in their further links."""
    schema = pa.schema([("run", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n", pa.int64()), ("bitmap", pa.binary()), ("document", pa.struct([
        ("place", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string())]))])
    sizes = np.array([len(x) for x in found])
    codes, places = np.concatenate(found).astype(np.int64), np.repeat(np.arange(len(found)), sizes)
    counts = np.array(words.counts, np.int64).reshape(-1, 4)[codes]
    sums = [np.bincount(places, counts[:, i], len(found)).astype(np.int64) for i in range(4)]
    columns = [pa.array(np.arange(len(found)), pa.int32()), pa.array(ids, pa.int64()), *map(pa.array, sums), pa.array(groups, pa.string())]

    def batch(rows: int, /, **filled: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([run] * rows, pa.string()) if f.name == "run" else filled.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

    yield batch(len(found), document=pa.StructArray.from_arrays(columns, fields=list(schema.field("document").type)))
    pair, place, links = _pair_places(codes, places, words)
    digits = int(links.max() - 1).bit_length() if len(links) else -1
    for plane in range(-1, digits):
        here = slice(None) if plane < 0 else (links - 1 >> plane) & 1 == 1
        distinct, owner, n = np.unique(pair[here], return_inverse=True, return_counts=True)
        for i in range(0, len(distinct), 50_000):
            a, b = np.searchsorted(owner, [i, i + 50_000])
            some = distinct[i : i + 50_000]
            maps = _bitmaps(owner[a:b] - i, place[here][a:b], len(some), len(found))
            yield batch(len(some), pair=pa.array(some), plane=pa.array(np.full(len(some), plane, np.int32)), n=pa.array(n[i : i + 50_000]), bitmap=maps)


def _parts(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Documents that are encoded together, at most so many."""
    at = 0
    for texts in text_chunks(batch.column("text")):
        for i in range(0, len(texts), most):
            yield batch.slice(at + i, min(most, len(texts) - i))
        at += len(texts)


def index_links(docs: DataFrame, files: TokenizerFiles, whole_groups: bool = False) -> DataFrame:
    """Rows of documents and bitmaps for every run of documents, stored in the session's shared folder."""
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = _Words(shared.value), 0
        ids, found, groups, size = [], [], [], 0
        name = lambda: f"{TaskContext.get().partitionId()}-{runs}"  # the same when a lost task runs again
        for part in (part for batch in batches for part in _parts(batch, PART_DOCS)):
            if ids and (size >= HELD_WORDS or len(ids) + len(part) > HELD_DOCS):
                yield from _run_rows(name(), ids, found, groups, words)
                ids, found, groups, size, runs = [], [], [], 0, runs + 1
                words = _Words(shared.value) if len(words.code) > KNOWN_WORDS else words
            ids.extend(part.column("doc_id").to_pylist())
            for codes in words.texts(part.column("text").to_pylist()):
                text = ";".join([words.groups[c] for c in codes])
                found.append(np.array(codes, np.int32))
                groups.append(text if whole_groups or not text else hashlib.sha256(text.encode()).hexdigest())
                size += len(codes)
        if ids:
            yield from _run_rows(name(), ids, found, groups, words)

    path = new_work_dir(docs.sparkSession, "token-links")
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _ROWS)
    with small_batches(docs.sparkSession):
        rows.write.parquet(path)
    shared.destroy()
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """a, b (token ids), documents that hold them linked, and links in all of them."""
    each = F.when(F.col("plane") < 0, 1).otherwise(F.expr("shiftleft(1L, greatest(plane, 0))"))
    counted = index.filter("pair IS NOT NULL").groupBy("pair").agg(F.sum(F.when(F.col("plane") < 0, F.col("n"))).alias("documents"), F.sum(each * F.col("n")).alias("links"))
    return counted.select(F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND(2**ID_BITS - 1).alias("b"), "documents", "links")


def _hand_out(table: pa.Table) -> pa.Table:
    """The documents of a run with what the pairs they hold count, read from the run's bitmaps."""
    documents = table.filter(pc.is_null(table.column("pair"))).column("document").combine_chunks()
    held, n = table.filter(pc.is_valid(table.column("pair"))), len(documents)
    plane, counted, top = (held.column(c).to_numpy() for c in ("plane", "documents", "top"))
    each = np.where(plane < 0, 1, 1 << np.maximum(plane, 0))
    best, total = np.zeros(n), np.zeros(n)
    for which, place in _members(held.column("bitmap").to_pylist(), n):
        total += np.bincount(place, (each * counted)[which], n)
        best += np.bincount(place, (each * top)[which], n)
    fields = dict(zip([f.name for f in documents.type], documents.flatten()))
    place = fields.pop("place").to_numpy()
    return pa.table({**fields, "n_best": best.astype(np.int64)[place], "count_sum": total.astype(np.int64)[place]})


def align_tokenizers(docs: DataFrame, files: TokenizerFiles, whole_groups: bool = False) -> DataFrame:
    """How the tokens of every document align, and how common the links between them are.

    Result, one row per input row: doc_id, n_a and n_b (tokens of each tokenizer),
    n_groups, n_links, groups, n_best (links to the token of B that most documents
    link to that token of A, ties included) and count_sum (over its links, the
    documents that hold the same pair linked). ``groups`` lists token ids as
    ``a1,a2|b1;a3|b2``: the text itself with ``whole_groups``, else its SHA-256.

    A text that is null or empty, or whose bytes either tokenizer does not give
    back, has no tokens: zeros and an empty string. Repeated rows each count as a
    document. Texts of any length are encoded whole, and an empty table gives an
    empty result. Only doc_id, a whole number or null, and text are read.
    """
    index = index_links(docs, files, whole_groups)
    commonest = F.max("documents").over(Window.partitionBy("a"))
    scored = pair_counts(index).select(
        F.shiftleft("a", ID_BITS).bitwiseOR(F.col("b")).alias("pair"), "documents", (F.col("documents") == commonest).cast("long").alias("top")
    )
    bitmaps = index.filter("pair IS NOT NULL").select("run", "pair", "plane", "bitmap").join(scored, "pair")
    rows = index.filter("pair IS NULL").select("run", "document").unionByName(bitmaps, allowMissingColumns=True)
    return rows.groupBy("run").applyInArrow(_hand_out, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")
