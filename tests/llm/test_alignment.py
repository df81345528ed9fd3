"""Token alignment against a plain version that encodes whole texts and compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import alignment

# Made-up texts: repeated and shared words, control strings of both tokenizers, many kinds of white space, characters that only bytes can spell.
TEXTS = [
    "the cat sat on the mat", "the cat sat on the mat", "The cat's 1234 cats sat; the mats don't!", "", None, " ", "  two  spaces  ", "line\n\n  next\tline \n", "<s> a </s><|endoftext|><unk> [INST]",
    "naïve façade 東京タワー 🙂🙂 ▁x", "naïve façade 東京タワー 🙂🙂 x y\u0085z\x1cq", "unbelievably" * 40, "a" * 300 + " " + "12 34 " * 50, "x", "ﬁ ² ① é ​ end", "\x00\x01 control",
] + [f"word{i} the shared tail of many texts, number {i * 7919}" for i in range(60)]


def plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._byte_letters()
    linked, groups_of = [], []
    for text in texts:
        whole, links, groups = f" {text}".encode(), Counter(), []
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text and b"".join(bytes_a) == whole == b"".join(bytes_b):
            ends = [{len(b"".join(x[: i + 1])) for i in range(len(x))} for x in (bytes_a, bytes_b)]
            at = [0, 0]
            for end in sorted(ends[0] & ends[1]):
                parts = []
                for side, (x, ids) in enumerate(((bytes_a, ids_a), (bytes_b, ids_b))):
                    k = at[side]
                    while len(b"".join(x[:k])) < end:
                        k += 1
                    parts.append(ids[at[side] : k])
                    at[side] = k
                groups.append(parts)
                links.update((i, j) for i in parts[0] for j in parts[1])
        linked.append(links)
        groups_of.append(groups)
    documents = Counter(pair for links in linked for pair in links)
    best: dict[int, int] = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [
        (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
            sum(n for p, n in links.items() if documents[p] == best[p[0]]), sum(n * documents[p] for p, n in links.items()),
        )
        for links, groups in zip(linked, groups_of)
    ]


@pytest.fixture(scope="module")
def files():
    return alignment.TokenizerFiles.from_folder()


@pytest.mark.parametrize("held", [10_000, 20])
def test_alignment_matches_whole_texts(spark, files, monkeypatch, held):
    """Also with many short runs, whose bitmaps must add up."""
    monkeypatch.setattr(alignment, "HELD_WORDS", held)
    monkeypatch.setattr(alignment, "PART_DOCS", min(held, 2))
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, run string, pair string").coalesce(2)
    want = {i: row for i, row in enumerate(plain(TEXTS))}
    assert {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, files, whole_groups=True).collect()} == want
    digests = {r["doc_id"]: r["groups"] for r in alignment.align_tokenizers(docs, files).collect()}
    assert digests == {i: hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "" for i, row in want.items()}


def test_pair_counts_hold_documents_and_links(spark, files):
    docs = spark.createDataFrame([(1, "dog dog dog"), (2, "dog"), (None, "dog")], "doc_id long, text string")
    counts = {(r["documents"], r["links"]) for r in alignment.pair_counts(alignment.index_links(docs, files)).collect()}
    assert (3, 5) in counts


def test_an_empty_table_gives_an_empty_result(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), files).count() == 0
