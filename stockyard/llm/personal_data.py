"""Finds and masks personal data in texts with Spark's own functions.

Patterns propose spans, checks of their digits confirm them (Luhn for cards, mod 97
for bank accounts), and words just before a span raise its score. The patterns use
possessive repeats, so a long run of digits costs one pass and no recursion.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHANUMERICS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: How many characters before a span are searched for context words.
CONTEXT_CHARS = 40


class Kind(NamedTuple):
    """A kind of personal data: what it looks like, how it is confirmed, how sure a match is."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _address_parts_fit(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _card_number(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _account_number(value: Column) -> Column:
    """ISO 7064 mod 97: letters count as 10 to 35, the first four characters come last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        number = F.instr(F.lit(ALPHANUMERICS), char) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


#: In the order in which spans are listed.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts_fit, 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _card_number, 0.9, "card|visa|credit|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(8, 15),
        0.7,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _account_number,
        0.9,
        "iban|account|bank",
    ),
    # Looks like many other numbers: it counts only beside words that name it.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.4,
        "ssn|social security",
    ),
)
LEAST_SCORE = 0.5
CONTEXT_GAIN = 0.2
SPANS = "array<struct<start:int,end:int,value:string>>"


def _placed(text: Column, kind: Kind, values: Column) -> Column:
    """Start, end and value of each match, from the lengths of the texts between them."""
    between = F.split(text, kind.pattern, -1)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pairs, begin, step, lambda done: done["spans"])


def _scored(text: Column, kind: Kind, spans: Column) -> Column:
    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(text, begin + 1, span["start"] - begin)
        gain = F.when(before.rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_GAIN).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (F.lit(kind.score) + gain).alias("score"),
        )

    return F.filter(F.transform(F.filter(spans, lambda s: kind.confirm(s["value"])), scored), lambda s: s["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``personal_data`` of (kind, start, end, score) spans, by kind and start.

    Matches of one kind never overlap: the leftmost wins, and one that fails its check
    still uses up its characters. Positions count code points. A null text counts as
    empty. A column of ``docs`` that is already called ``personal_data`` is replaced.
    """
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    found = row.select(
        "*", *[F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)).alias(kind.name) for kind in KINDS]
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = [
        F.when(F.size(kind.name) > 0, _scored(F.col("text"), kind, _placed(F.col("text"), kind, F.col(kind.name)))).otherwise(none)
        for kind in KINDS
    ]
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "personal_data"]
    return found.select(*kept, F.concat(*spans).alias("personal_data"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans share one mark."""

    def step(done: Column, span: Column) -> Column:
        before = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        masked = F.concat(done["out"], before, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"]).otherwise(masked).alias("out"),
        )

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(in_order, begin, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
