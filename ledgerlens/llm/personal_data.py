"""Find personal data in whole texts with patterns, checksums and the words around a match.

Each kind of data has a pattern that proposes spans, a test that the proposed
text must pass, and a prior score. Words near a span that name its kind raise
the score. Some kinds, such as e-mail addresses, are certain enough by
themselves; others, such as phone numbers without a country code, need such words.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least score of a span.
MIN_SCORE = 0.5
#: What a fitting word near a span adds to its score.
WORD_BONUS = 0.3
#: Characters on either side of a span in which such words count.
NEARBY = 40
_RUN = 256
_BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _is_iban(value: Column) -> Column:
    """Whether the remainder by 97 is 1, with the first four characters moved to the end and letters counted from 10."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.ascii(F.substr(turned, i, F.lit(1))))
    rest = F.aggregate(codes, F.lit(0), lambda acc, c: F.when(c < 58, acc * 10 + c - 48).otherwise(acc * 100 + c - 55) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. No match of ``pattern`` may be empty; texts without ``mark`` hold none."""

    name: str
    pattern: str
    prior: float
    words: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    mark: str = ""


# A run of characters is entered at its start only, or where the last match ended, and repeats
# are possessive: both keep the matches and make the search linear in the text.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|email|contact|write", mark="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server|login",
         lambda value: value.rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$"), "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|credit|visa|karte|carte|tarjeta", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax|telefon",
         lambda value: F.length(_digits(value)).between(9, 15), "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.7, "iban|account|bank|konto",
         _is_iban),
    Kind("local_phone", r"(?<![0-9+().-])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20-])[0-9]{3}-[0-9]{4}(?![0-9-])", 0.3,
         "phone|tel|call|mobile|fax|telefon", mark="-"),
)


def running_sums(steps: Column) -> Column:
    """Sums of an array's elements up to each one.

    Arrays grow by copying, so the sums are built in runs of ``_RUN`` and then joined.
    """
    def sums(values: Column, start: Column) -> Column:
        first = F.struct(start.cast("long").alias("sum"), F.array().cast("array<bigint>").alias("sums"))
        return F.aggregate(
            values, first,
            lambda acc, v: F.struct((acc["sum"] + v).alias("sum"), F.array_append(acc["sums"], acc["sum"] + v).alias("sums")),
            lambda acc: acc["sums"])

    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _RUN).cast("int")), lambda i: F.slice(steps, i * _RUN + 1, F.lit(_RUN)))
    totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0).cast("long"), lambda acc, v: acc + v))
    ends = sums(totals, F.lit(0))
    return F.flatten(F.transform(
        F.arrays_zip(runs.alias("run"), totals.alias("total"), ends.alias("end")), lambda x: sums(x["run"], x["end"] - x["total"])))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans`` to every row, in place of ``text``.

    A span has ``start`` and ``end`` (code points, end exclusive), the number
    ``order`` and the ``name`` of its kind, and its ``score``; spans stand in
    order of start and kind. Matches of one kind do not overlap, and one that fails
    its test is dropped whole. A null or empty text has no spans. Rows are read one
    by one, so repeated ones give repeated results, and further columns are kept
    unless named ``text`` or ``spans``.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("text", "spans")]).alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    rows = rows.select("*", *[
        F.when(F.contains("text", F.lit(k.mark)), F.regexp_extract_all("text", F.lit(k.pattern), 0)).otherwise(none).alias(k.name)
        for k in kinds])
    rows = rows.select("*", *[
        F.when(F.size(k.name) > 0, F.split("text", k.pattern, -1)).otherwise(none).alias(f"{k.name}_between") for k in kinds]).drop("text")
    rows = rows.select("*", *[
        F.when(F.size(k.name) > 0, _starts(F.col(k.name), F.col(f"{k.name}_between"))).alias(f"{k.name}_starts") for k in kinds])
    spans = F.concat(*[_spans(k, i) for i, k in enumerate(kinds)])
    return rows.select("row.*", F.sort_array(spans).alias("spans"))


def _starts(found: Column, between: Column) -> Column:
    """Where each match begins, after all text and matches before it; at last, where the text ends."""
    return running_sums(F.zip_with(
        between, F.concat(F.array(F.lit("")), found), lambda text, match: F.length(text) + F.length(match)))


def count_spans(spans: Column, *names: str) -> Column:
    """Number of spans of the named kinds."""
    return F.size(only_kinds(spans, *names)).cast("long")


def only_kinds(spans: Column, *names: str) -> Column:
    return F.filter(spans, lambda s: s["name"].isin(*names))


def _spans(kind: Kind, order: int) -> Column:
    between = F.col(f"{kind.name}_between")
    # Zipped, as an array that is looked up inside a function may be computed again for each element.
    matches = F.arrays_zip(
        F.col(kind.name).alias("value"), F.col(f"{kind.name}_starts").alias("start"), between.alias("before"),
        F.slice(between, 2, 2**30).alias("after"))

    def span(m: Column) -> Column:
        around = F.concat(F.right(m["before"], F.lit(NEARBY)), F.lit(" "), F.left(m["after"], F.lit(NEARBY)))
        bonus = F.when(around.rlike(rf"(?i)\b(?:{kind.words})\b"), WORD_BONUS).otherwise(0.0)
        return F.when(m["value"].isNotNull() & kind.valid(m["value"]), F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), (m["start"] + F.length(m["value"])).alias("end"),
            F.lit(kind.name).alias("name"), (F.lit(kind.prior) + bonus).alias("score")))

    empty = F.array().cast("array<struct<start:bigint,order:int,end:bigint,name:string,score:double>>")
    found = F.filter(F.transform(matches, span), lambda s: s.isNotNull() & (s["score"] >= MIN_SCORE))
    return F.when(F.size(kind.name) > 0, found).otherwise(empty)


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")
