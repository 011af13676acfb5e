"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts a score.

Everything is a Spark SQL expression.  The parts of a text between the matches of a pattern and the
matches themselves give the place of every match by running lengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.names import refuse_columns
from loglens.sources.tables import read_table

BEFORE = 40
REPORTED = 0.5
#: Matches walked before their list joins that of the whole text.
STRETCH = 256
_NO_SPANS = "cast(array() as array<struct<start:int,order:int,kind:string,end:int,score:double>>)"


#: Characters of an account number by country, those without a registered format included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers end where their country says, whatever follows: a capitalised word or a number
    after a space looks like one more group."""
    kinds = (rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})\b"  # few words pass the first test


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """An account number: country and check digits go last, letters count 10 to 35, and the
    remainder by 97 must be 1."""
    code = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).when(
        c != "", F.ascii(c) - 55).otherwise(-1))
    rest = F.aggregate(values, F.lit(0), lambda r, v: F.when(v < 0, r).otherwise(
        (r * F.when(v > 9, 100).otherwise(10) + v) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap necessary condition on the text, ``score`` the confidence of a confirmed
    match, and ``context`` words shortly before the match add 0.4.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# A match can only begin where the one before ended or where a run of its first characters begins,
# which the leading groups say; with possessive repeats each pattern takes linear time.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, "mail|contact"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?(?:\.|$)){4}$"), 0.6, "address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)), 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda m: F.length(_digits(m)).between(10, 15), 0.7, "phone|call|mobile|tel|fax"),
    Kind("iban", _account_pattern(), "", _mod_97, 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """The confirmed matches of one kind, as structs of start, order, kind, end and score."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # Walk the matches with the text between them: ``at`` is the end of the last one, and only
    # confirmed matches join the list.
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))

    def step(state: Column, pair: Column) -> Column:
        start, match = state["at"] + F.length(pair["gap"]), pair["match"]
        near = F.lower(F.right(pair["gap"], F.lit(BEFORE))).rlike(kind.context)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                        (start + F.length(match)).alias("end"),
                        (F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)).alias("score"))
        return F.struct(F.coalesce(start + F.length(match), state["at"]).alias("at"),
                        F.when(match.isNotNull() & kind.valid(match), F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    def walk(pairs: Column) -> Column:
        """Walk in stretches: a longer list is copied once a stretch, not once a match."""
        def stretch(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.expr(_NO_SPANS).alias("found"))
            own = F.aggregate(F.slice(pairs, first, F.lit(STRETCH)), start, step)
            return F.transform(F.array(own), lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], x["found"]).alias("found")))[0]

        none = F.struct(F.lit(0).alias("at"), F.expr(_NO_SPANS).alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(STRETCH)), none, stretch)["found"]

    # In a lambda the pairs are cut once and not for every stretch.
    return F.transform(F.array(pairs), walk)[0]


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: an array of (start, order, kind, end, score), by start and then kind.

    Places count code points and ``end`` is exclusive.  Spans of one kind never overlap; spans of
    different kinds may.  A NULL or empty text has no spans.  All other columns pass through; a
    clash with the name ``spans`` is an error.
    """
    refuse_columns(docs, spans)
    whole = F.coalesce(F.col(text), F.lit(""))
    found = []
    for order, kind in enumerate(KINDS):
        likely = whole.contains(kind.hint) if kind.hint else F.lit(True)
        likely = likely & whole.rlike(kind.pattern)
        found.append(F.when(likely, _spans(whole, kind, order)).otherwise(F.expr(_NO_SPANS)))
    everything = F.filter(F.concat(*found), lambda x: x["score"] >= REPORTED)
    return docs.withColumn(spans, F.array_sort(everything))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of e-mail addresses, IP addresses, card and phone numbers of every document, a digest
    of these spans, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, root, "documents", spread=True).select("doc_id", "text")).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["order"] < len(BASE_KINDS))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
