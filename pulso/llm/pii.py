"""Finding personal data in texts with DataFrame functions only.

Regular expressions propose spans, validators confirm them (Luhn for cards, mod-97 for account
numbers, ranges and digit counts for addresses and phones), and words shortly before a span raise its
score. A kind whose form is common in other text, such as social security numbers, scores too little
without such a word, and its spans then stay out. All positions are code points with an exclusive end.

Defined results: NULL text counts as empty and gives no spans; equal texts give equal spans; overlapping
spans all stay; an empty table gives no rows; other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm.common import whole_text

CONTEXT_CHARS = 40

#: What a word of context adds to a span's score, and the least score of a span that counts.
CONTEXT_SCORE, LEAST_SCORE = 0.25, 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    def share(digit: Column, place: Column) -> Column:
        d = digit.cast("int") * (place % 2 + 1)
        return F.when(d > 9, d - 9).otherwise(d)

    parts = F.transform(F.split(F.reverse(number), ""), share)
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end, A = 10 to Z = 35."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes a span, what confirms it, what precedes it in prose.

    ``hint`` is a plain string that every match contains; texts without it are not searched.
    With ``head``, a match takes only that many characters and its group 1 looks ahead for the whole
    value, so that a value that begins within an unconfirmed one is found as well. ``score`` is that of
    a confirmed span without context.
    """

    name: str
    pattern: str
    confirm: object
    context: str
    hint: str = ""
    head: int = 0
    score: float = 0.7


OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Countries by the length of their account numbers, spaces not counted.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """An account number in groups of four, as long as its country has them; other country codes may have any length."""
    def shape(codes: str, groups: str, rest: str) -> str:
        return rf"{codes}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{rest}\b"

    known = {length: codes.replace(" ", "|") for length, codes in ACCOUNT_LENGTHS.items()}
    shapes = [shape(f"(?:{codes})", str(length // 4 - 1), rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
              for length, codes in known.items()]
    other = shape(f"(?!{'|'.join(known.values())})[A-Z]{{2}}", "2,7", r"(?:\x20?[A-Z0-9]{1,3})?")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=({'|'.join([*shapes, other])}))[A-Z0-9]{{4}}"


#: In the order in which spans that start together are listed. Possessive quantifiers and look-behinds
#: change no match; they keep the search linear on very long runs.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), r"\bip\b|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(digits(v)).between(12, 19) & luhn(digits(v)), "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(digits(v)).between(9, 15), "phone|call|tel|mobile", "+"),
    Kind("iban", account_pattern(),
         lambda v: F.length(F.regexp_replace(v, " ", "")).between(15, 34) & mod97(v), "iban|account|bank", head=4),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda v: F.lit(True), r"social security|\bssn\b|taxpayer", "-", score=0.3),
]


def kind_spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, leftmost first: array of (start, rank, end, kind, value, score).

    The text cut at the matches gives the gaps between them; running sums over gap and match lengths
    give the positions.
    """
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>")

    def take(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.when(near, kind.score + CONTEXT_SCORE).otherwise(kind.score)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        piece["value"].alias("value"), score.alias("score"))
        good = piece["value"].isNotNull() & (score >= LEAST_SCORE) & F.coalesce(kind.confirm(piece["value"]), F.lit(False))
        return F.struct((start + kind.head if kind.head else end).alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), take, lambda state: state["found"])
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(empty) if kind.hint else found


def personal_data(docs: DataFrame, text_col: str = "text", kinds: list[Kind] | None = None) -> DataFrame:
    """``docs`` with a column ``spans``: every confirmed span, by start and then kind, with its text and score."""
    text = whole_text(text_col)
    found = [kind_spans(text, kind, rank) for rank, kind in enumerate(kinds or KINDS)]
    return docs.withColumn("spans", F.sort_array(F.concat(*found)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: str | Column, names: list[str]) -> Column:
    """The spans of the named kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(names))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many e-mail addresses, IP addresses, cards and phones, where each span lies, and its score."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = personal_data(docs).select("doc_id", "spans")
    base = [kind.name for kind in KINDS[:4]]
    counts = [F.size(of_kinds("spans", [k])).cast("long").alias(f"n_{k}") for k in base]
    base_list = span_list(of_kinds("spans", base))
    return found.select("doc_id", *counts, F.sha2(base_list.cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))
