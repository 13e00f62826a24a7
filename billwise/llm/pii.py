"""Finding personal data in texts with patterns, checksums and context words.

Patterns propose spans, validators confirm them (Luhn for card numbers, mod 97 for bank
accounts, digit counts and value ranges for the rest), and words shortly before a span raise its
score. Kinds without a validator of their own count only with such a word nearby. Everything is
Spark expressions on one row at a time: one scan, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span that are searched for context words.
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.2
LEAST_SCORE = 0.5


# Countries by the length of their bank account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, codes in ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """``score`` is what a valid span gets without context. A pattern with ``ahead`` matches the
    empty text before a span, which is its first group, so spans are also tried where an invalid
    one that began earlier would cover them."""

    name: str
    pattern: str
    score: float
    context: str
    ahead: bool = False


# The possessive quantifiers and look-behinds keep matching linear on very long runs of letters
# or digits; they don't change which spans match. \G lets a match begin where the last ended.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", 0.8, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?=({_ACCOUNT})(?![A-Za-z0-9]))",
         0.8, "iban|account|konto|bank", ahead=True),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, r"\bssn\b|social"),
)
KINDS = BASE_KINDS + MORE_KINDS

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _mod_97(account: Column) -> Column:
    """Remainder of the account number with its first four characters moved to the end and
    letters read as 10 to 35."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest).otherwise(
            (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97))


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda: F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": lambda: F.length(digits).between(9, 15),
        "iban": lambda: _mod_97(found) == 1,
        "ssn": lambda: ~found.rlike("^(?:000|666|9)|-00-|-0000$"),
    }[kind]()


def _spans(order: int, kind: Kind, found: Column, gaps: Column) -> Column:
    """Spans (start, order, end, kind, score) of the valid matches ``found``, whose positions
    follow from the lengths of the matches and of the ``gaps`` of text before each."""
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    steps = F.transform(found, lambda m, i: F.struct(m.alias("match"),
                                                     F.get(gaps, i).alias("gap")))
    last = lambda *texts: F.right(F.concat(*texts), F.lit(CONTEXT_CHARS))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["match"])
        before = last(done["before"], step["gap"])
        score = kind.score + F.when(F.lower(before).rlike(kind.context),
                                    CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        good = _is_valid(kind.name, step["match"])
        if kind.score < LEAST_SCORE:
            good &= score >= LEAST_SCORE
        if kind.ahead:
            good &= start >= done["free"]
        return F.struct(
            (start if kind.ahead else end).alias("at"),
            (F.when(good, end).otherwise(done["free"]) if kind.ahead else done["free"])
            .alias("free"),
            (before if kind.ahead else last(before, step["match"])).alias("before"),
            F.when(good, F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), F.lit("").alias("before"),
                     none.alias("spans"))
    listed = F.aggregate(steps, begin, add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, listed).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of (start, order, end, kind, score), by start and then
    by the order of ``KINDS``.

    Positions count code points from 0, ends are exclusive. Spans of one kind don't overlap;
    those of different kinds may. A null or empty text has no spans; a column of the name
    ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.drop("spans").withColumns(
        {f"_found_{k.name}": F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(int(k.ahead)))
         for k in KINDS})
    for order, k in enumerate(KINDS):
        matches = F.col(f"_found_{k.name}")
        gaps = F.split(whole, k.pattern, -1)
        if k.ahead:  # An empty match at the very start gives no gap before it.
            gaps = F.when(F.size(gaps) > F.size(matches), gaps).otherwise(
                F.concat(F.array(F.lit("")), gaps))
        gaps = F.when(F.size(matches) > 0, gaps)
        found = found.withColumn(f"_gaps_{k.name}", gaps).withColumn(
            f"_spans_{k.name}", _spans(order, k, matches, F.col(f"_gaps_{k.name}")))
    return (found.withColumn("spans", F.array_sort(F.concat(
                *[F.col(f"_spans_{k.name}") for k in KINDS])))
            .select(*[c for c in docs.columns if c != "spans"], "spans"))


def spans_as_text(spans: Column) -> Column:
    """Comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
