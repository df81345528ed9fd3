"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is built from Spark expressions. The patterns use possessive loops
and start only where a run of characters starts, so long runs cost linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches whose places are summed together; only sums pass from one block to the next, so long texts cost little more per match.
BLOCK = 128
# Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
MIN_SCORE = 0.6


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _digits_between(hit: Column, low: int, high: int) -> Column:
    return F.length(_digits(hit)).between(low, high)


def _mod_97(hit: Column) -> Column:
    """International account numbers: first four characters last, letters as 10 to 35, remainder 1."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        value = F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step) == 1)


def _like_a_key(hit: Column) -> Column:
    """Keys and access tokens mix letters with many digits; paths and long words don't."""
    return hit.rlike("[A-Za-z]") & hit.rlike("[0-9](?:[^0-9]*[0-9]){3}") & ~hit.rlike("/.*/")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a confirmed span has before its surroundings count; spans
    at or above MIN_SCORE are reported.
    """

    name: str
    hint: str  # a text without a match of this cheap pattern has no span
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++", lambda hit: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", "[0-9][.][0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.7, "address|server|host|ip"),
    Kind("card", "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9]){13,}+", lambda hit: _digits_between(hit, 14, 19) & F.call_function("luhn_check", _digits(hit)), 0.8, "card|visa|credit|pay"),
    Kind("phone", "[+][0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda hit: _digits_between(hit, 10, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z][A-Z][0-9][0-9]", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod_97, 0.9, "iban|account|bank"),
    Kind("local_phone", "[0-9][ .-][0-9]", r"(?<![0-9+.(-])(?<!\+[0-9] )(?<!\+[0-9]{2} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda hit: F.lit(True), 0.4, "phone|call|tel|mobile|fax"),
    Kind("national_id", "[0-9]-[0-9][0-9]-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda hit: F.lit(True), 0.4, "ssn|social|security|taxpayer"),
    Kind("secret", "[A-Za-z0-9+/_-]{24}", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}+=*+", _like_a_key, 0.4, "token|secret|password|passwd|credential|api[ _-]?key|access[ _-]?key"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_CONTEXT_GAIN = 0.3


def _proposed(kind: Kind) -> Column:
    """Valid matches as (start, end) in code points: the pieces between matches give their places."""
    text = F.col("text")
    pieces = F.split(text, kind.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.filter(F.zip_with(hits, pieces, lambda hit, piece: F.struct(hit.alias("hit"), F.length(piece).alias("gap"))), lambda p: p["hit"].isNotNull())
    span = "start:int,end:int,hit:string"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<{span}>>").alias("spans"))

    def place(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + pair["gap"]
        end = begin + F.length(pair["hit"])
        found = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(kind.valid(pair["hit"]), F.concat(acc["spans"], F.array(found))).otherwise(acc["spans"]).alias("spans"))

    def blocks(pairs: Column) -> Column:
        """Places within each block of matches, and the block's length."""
        starts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.aggregate(F.slice(pairs, i, F.lit(BLOCK)), start, place))

    def shifted(blocks: Column) -> Column:
        offsets = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))
        move = lambda s, by: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["hit"].alias("hit"))
        return F.flatten(F.zip_with(blocks, F.slice(offsets, F.lit(1), F.size(blocks)), lambda b, by: F.transform(b["spans"], lambda s: move(s, by))))

    # Arrays of one element name a value, so that it is computed once.
    return F.flatten(F.transform(F.array(pairs), lambda p: F.flatten(F.transform(F.array(blocks(p)), shifted))))


def _scored(kind: Kind, order: int) -> Column:
    def score(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(F.col("text"), begin + 1, s["start"] - begin)
        after = F.substr(F.col("text"), s["end"] + 1, F.lit(CONTEXT_CHARS))
        near = F.concat(before, F.lit(" "), after).rlike(rf"(?i)\b(?:{kind.context})")
        return F.struct(
            s["start"].alias("start"),
            F.lit(order).alias("order"),
            s["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.round(kind.score + F.when(near, _CONTEXT_GAIN * (1 - kind.score) + 0.1).otherwise(0.0), 3).alias("score"),
        )

    found = F.transform(_proposed(kind), score)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    return F.when(F.col("text").rlike(kind.hint), F.filter(found, lambda s: s["score"] >= MIN_SCORE)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the personal data in each text, ordered by start and then kind.

    A span has start, order (of its kind), end (exclusive), kind and score;
    places are in code points. Email addresses, IP addresses, payment cards and
    international phone numbers count wherever they stand; account numbers must
    pass mod-97; local phone numbers, national ids and secrets (keys and access
    tokens) only count beside a word that speaks of them. Null and empty texts have
    no spans, and repeated rows get equal ones. Texts of any length are searched
    whole; an empty table gives an empty result. Other columns stay as they are;
    one named ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(*[F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns if c != "spans"], text.alias("text"))
    for i, kind in enumerate(KINDS):
        found = found.withColumn(f"of_{kind.name}", _scored(kind, i))
    spans = F.sort_array(F.concat(*[f"of_{k.name}" for k in KINDS]))
    return found.select(*[F.col(f"`in_{c}`").alias(c) for c in docs.columns if c != "spans"], spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data by its kind in angle brackets, such as ``<EMAIL>``.

    Overlapping spans become one mask, named after the first. Columns stay the
    same; null texts stay null.
    """
    found = find_personal_data(docs.drop("spans"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substr(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        masked = F.concat(acc["parts"], F.array(gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], masked).otherwise(acc["parts"]).alias("parts")
        )

    def join(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(F.col("text"), acc["at"] + 1))

    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, join)).otherwise(F.col("text"))
    return found.withColumn("text", masked).select(*[F.col(f"`{c}`") for c in docs.columns])


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind and all spans as text: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    Spans are written kind:start:end and joined by commas; base_sha256 covers
    the four kinds that need no context.
    """

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
