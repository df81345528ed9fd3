"""Language identification with interpolated Kneser-Ney character models.

Each language has its own model: for every order, the n-grams' hashes in a
sorted array beside their log probabilities, and the contexts' hashes beside
their back-off weights. A text gets the language with the lowest cross-entropy
per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import mix, text_chunks

ORDER = 4
SPACE = 32
UNKNOWN = "und"
# Lengths beyond this no longer make a text's cross-entropy steadier.
STEADY_CHARS = 400
# Share of an accepted text that may be unlike its language: addresses, names, code or quotations.
FOREIGN_SHARE = 0.25


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Code point to lower-case letter; everything that is no letter becomes a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letters(text: str) -> np.ndarray:
    """The text's letters, lower-cased, with one space between words, after a start and before an end."""
    codes = _folding()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    before = np.empty_like(codes)
    before[:1], before[1:] = SPACE, codes[:-1]
    kept = codes[(codes != SPACE) | (before != SPACE)]
    tail = [] if len(kept) and kept[-1] == SPACE else [SPACE]
    return np.concatenate([np.full(ORDER - 1, SPACE, np.uint32), kept, np.array(tail, np.uint32)])


def _key(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    h = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        h = h * np.uint64(0x100000001B3) + column.astype(np.uint64)
    return mix(h)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class CharacterModel:
    """Log probabilities of one language; ``orders[n - 1]`` holds the arrays of the n-grams."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    unseen: float = 0.0

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit from distinct n-grams of the highest order and their counts."""
        levels = [(grams, counts)]
        while levels[-1][0].shape[1] > 1:  # lower orders count in how many different places a gram continues
            levels.append(np.unique(levels[-1][0][:, 1:], axis=0, return_counts=True))
        model = cls(unseen=-np.log(len(levels[-1][0]) + 1.0))
        for grams, counts in reversed(levels):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
            contexts, context, types = np.unique(_key(grams[:, :-1]), return_inverse=True, return_counts=True)
            totals = np.bincount(context, counts)
            spread = discount * types / totals
            p = (counts - discount) / totals[context] + spread[context] * np.exp(model.log_p(grams[:, 1:]))
            keys = _key(grams)
            order = np.argsort(keys)
            model.orders.append((keys[order], np.log(p)[order], contexts, np.log(spread)))
        return model

    def log_p(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of each row's last character after the ones before it."""
        n = grams.shape[1]
        if n == 0 or len(self.orders) < n:
            return np.full(len(grams), self.unseen)
        keys, values, contexts, spread = self.orders[n - 1]
        at, found = _lookup(keys, _key(grams))
        out = values[at] if len(values) else np.zeros(len(grams))
        if not found.all():
            rest = grams[~found]
            at, known = _lookup(contexts, _key(rest[:, :-1]))
            out[~found] = np.where(known, spread[at], 0.0) + self.log_p(rest[:, 1:])
        return out


@dataclass
class LanguageModel:
    """Models by language, the calibrated sharpness of scores and the limits of rejection."""

    languages: list[str]
    models: list[CharacterModel]
    sharpness: float = 10.0
    usual: np.ndarray | None = None
    limit: float = np.inf
    allowance: float = 0.0

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character for each text and language, and each text's characters."""
        runs = [letters(t) for t in texts]
        sizes = np.array([len(r) - ORDER + 1 for r in runs])
        codes = np.concatenate(runs)
        grams = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
        ends = np.cumsum([len(r) for r in runs])
        at = np.arange(sizes.sum()) + np.repeat((ORDER - 1) * np.arange(len(runs)), sizes)
        first = ends - np.array([len(r) for r in runs]) - (ORDER - 1) * np.arange(len(runs))
        packed = _key(grams)[at]
        _, one, which = np.unique(packed, return_index=True, return_inverse=True)
        distinct = grams[at[one]]
        sums = np.stack([np.add.reduceat(m.log_p(distinct)[which], first) for m in self.models], axis=1)
        return -sums / sizes[:, None], sizes

    def strangeness(self, entropy: np.ndarray, best: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (entropy[np.arange(len(best)), best] - self.usual[best] - self.allowance) * np.sqrt(np.minimum(sizes, STEADY_CHARS))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, cross-entropy and acceptance of each text."""
        names = [UNKNOWN] * len(texts)
        score, lowest, accepted = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)
        spoken = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if spoken and self.models:
            entropy, sizes = self.cross_entropy([texts[i] for i in spoken])
            best = entropy.argmin(axis=1)
            low = entropy.min(axis=1)
            for i, b in zip(spoken, best):
                names[i] = self.languages[b]
            score[spoken] = 1 / np.exp(-self.sharpness * (entropy - low[:, None])).sum(axis=1)
            lowest[spoken] = low
            accepted[spoken] = self.strangeness(entropy, best, sizes) <= self.limit
        return names, score, lowest, accepted


def fit_languages(docs: DataFrame, docs_per_language: int = 2000, false_rejections: float = 0.001) -> LanguageModel:
    """Fit a model per language from labelled texts (columns doc_id, text, lang).

    About ``docs_per_language`` whole documents of each language are used, chosen
    by a hash of doc_id; this bounds the size of the models, which are shipped to
    every task. A fifth of them is kept out of the counts and calibrates scores
    and rejection: at most ``false_rejections`` of those, with half as much again
    in distance, would be turned away. A text may also hold a share of foreign
    matter, FOREIGN_SHARE, whose cost is taken from how much worse the other
    languages' models fit; with a single language that cost is unknown and
    nothing is allowed for it. Rows without text or lang are ignored.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language sample")), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.withColumn("place", place).filter(F.col("place") < share[F.col("lang")])
    fold = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("calibration")), F.lit(5)) == 0
    counted = (
        sample.filter(~fold)
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, " + ", ".join(f"c{i} int" for i in range(ORDER)) + ", n long")
        .groupBy("lang", *[f"c{i}" for i in range(ORDER)])
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = counted.column("lang").to_numpy()
    grams = np.stack([counted.column(f"c{i}").to_numpy() for i in range(ORDER)], axis=1).astype(np.uint32)
    counts = counted.column("n").to_numpy()
    names = sorted(set(langs))
    model = LanguageModel(names, [CharacterModel.fit(grams[langs == x], counts[langs == x]) for x in names])
    return _calibrated(model, sample.filter(fold).select("lang", "text"), false_rejections)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            rows = batch.column("text").filter(pa.array(langs == lang))
            for texts in text_chunks(rows):
                grams = np.concatenate([np.lib.stride_tricks.sliding_window_view(letters(t), ORDER) for t in texts.to_pylist()])
                _, one, n = np.unique(_key(grams), return_index=True, return_counts=True)
                columns = [pa.array(grams[one, i].astype(np.int32)) for i in range(ORDER)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(one), pa.string()), *columns, pa.array(n)], ["lang", *[f"c{i}" for i in range(ORDER)], "n"]
                )


def _calibrated(model: LanguageModel, held_back: DataFrame, false_rejections: float) -> LanguageModel:
    """Choose the sharpness with the best log loss, and the usual and the highest tolerated cross-entropy."""
    shared = held_back.sparkSession.sparkContext.broadcast(model)
    width = len(model.languages)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column("text")):
                entropy, sizes = shared.value.cross_entropy(texts.to_pylist())
                lang = batch.column("lang").slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([lang, pa.array(list(entropy), pa.list_(pa.float64())), pa.array(sizes)], ["lang", "entropy", "size"])

    seen = held_back.mapInArrow(measure, "lang string, entropy array<double>, size long").toArrow()
    rows = [(model.languages.index(x), e, n) for x, e, n in zip(*(seen.column(c).to_pylist() for c in seen.column_names)) if x in model.languages]
    model.usual = np.full(width, np.inf)
    if not rows:
        model.usual[:] = 0.0
        return model
    truth, entropy, sizes = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    own = entropy[np.arange(len(truth)), truth]

    def loss(sharpness: float) -> float:
        return float(np.mean(sharpness * own + np.log(np.exp(-sharpness * entropy).sum(axis=1))))

    model.sharpness = min((2.0**k for k in range(0, 8)), key=loss)
    for i in range(width):
        model.usual[i] = np.median(own[truth == i]) if (truth == i).any() else np.median(own)
    model.limit = 1.5 * max(float(np.quantile(model.strangeness(entropy, truth, sizes), 1 - false_rejections)), 1.0)
    if width > 1:
        others = np.where(np.arange(width) == truth[:, None], np.inf, entropy).min(axis=1)
        model.allowance = FOREIGN_SHARE * max(float(np.median(others - own)), 0.0)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1), ``cross_entropy`` and ``accepted`` to each document.

    Whole texts are read. Texts that are null or have no letter are ``und`` with
    score 0 and are not accepted; neither are texts far from anything that the
    models learned, though they keep the nearest language. Columns of those names
    are replaced, all others stay. Without any learned language all are ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, lang_score double, cross_entropy double, accepted boolean>")
    def identified(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(part.to_pylist()) for part in text_chunks(texts)]
        names = [x for p in parts for x in p[0]]
        numbers = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0) for i in (1, 2, 3)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(numbers[0]), pa.array(numbers[1]), pa.array(numbers[2].astype(bool))],
            ["lang_pred", "lang_score", "cross_entropy", "accepted"],
        )

    fields = ["lang_pred", "lang_score", "cross_entropy", "accepted"]
    kept = [c for c in docs.columns if c not in fields]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), identified("text").alias("found"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], *[F.col("found").getField(f).alias(f) for f in fields])
