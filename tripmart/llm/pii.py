"""Personal data in texts: e-mail addresses, IP addresses, payment cards, phones, bank accounts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Code points before a span in which context words count.
CONTEXT_CHARS = 40
#: A span is reported from this score on.
MIN_SCORE = 0.5
_BLOCK = 256


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def is_ip(span: Column) -> Column:
    return F.forall(F.split(span, "[.]"), lambda part: F.char_length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(F.split(span, "[.]"), lambda part: F.coalesce(F.right(F.ltrim(part, F.lit("0")), F.lit(3)).try_cast("int"), F.lit(0)) <= 255)


def is_card(span: Column) -> Column:
    return F.char_length(digits(span)).between(14, 19) & F.call_function("luhn_check", digits(span))


def is_phone(span: Column) -> Column:
    return F.char_length(digits(span)).between(10, 15)


def is_iban(span: Column) -> Column:
    """Mod-97 over the account number, then country and check digits, letters counting from 10."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    symbols = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")
    values = F.transform(F.filter(symbols, lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.char_length(plain).between(15, 34) & (F.aggregate(values, F.lit(0), lambda rest, v: F.when(v > 9, rest * 100 + v).otherwise(rest * 10 + v) % 97) == 1)


#: Characters of an account number, by country code.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO FK GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """What a kind of data looks like, what confirms it, and the score without and with context.

    Patterns repeat without giving back, and start only where a run of their characters does,
    so that time and stack stay small on endless runs. `needs` is a string that every span has;
    without one, every span matches `digits`.
    With `taken`, the span is the first group, which looks ahead, and a match takes up only so
    many characters: a span that isn't confirmed then hides none that starts inside it.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    needs: str = ""
    context: str = ""
    taken: int = 0
    digits: str = "[0-9]{2}"


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 1.0, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip, 1.0, "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", is_card, 1.0, digits="[0-9][ -]?[0-9]"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone, 1.0, "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=((?:{IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}", is_iban, 0.9, taken=2),
    Kind("local_phone", r"(?<![0-9A-Za-z+().-])\(?[0-9]{2,5}\)?(?:[ /.-][0-9]{2,5}){1,4}+(?![0-9A-Za-z])", lambda s: F.char_length(digits(s)).between(7, 12), 0.2, context=r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column) -> Column:
    """Sums of all earlier values, for each value. Blocks keep the cost of appending low."""
    zero = F.lit(0).cast("long")

    def appended(numbers: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.expr("cast(array() as array<bigint>)").alias("all"))
        step = lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.concat(s["all"], F.array(s["sum"])).alias("all"))
        return F.aggregate(numbers, first, step, lambda s: s["all"])

    def by_block(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(_BLOCK))
        blocks = F.transform(starts, lambda i: F.slice(v, i + 1, F.lit(_BLOCK)))
        return bind(blocks, lambda b: bind(appended(F.transform(b, lambda x: F.aggregate(x, zero, lambda s, y: s + y)), zero), lambda sums: F.flatten(F.zip_with(b, sums, appended))))

    return bind(values, by_block)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans: start and end in code points, end exclusive, and score.

    The pieces between matches and the matches themselves alternate, so that their lengths
    add up to the positions.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.taken else 0)).alias("spans"), F.split(text, kind.pattern, -1).alias("gaps"))

    def positions(f: Column) -> Column:
        steps = F.zip_with(F.slice(f["gaps"], F.lit(1), F.size(f["spans"])), f["spans"], lambda g, s: (F.char_length(g) + (F.lit(kind.taken) if kind.taken else F.char_length(s))).cast("long"))
        placed = F.arrays_zip(f["spans"].alias("span"), f["gaps"].alias("gap"), running_sums(steps).alias("before"))
        placed = F.filter(placed, lambda p: p["span"].isNotNull() & (kind.confirm(p["span"]) if kind.confirm else F.lit(True)))

        def span(p: Column) -> Column:
            start = p["before"] + F.char_length(p["gap"])
            near = F.right(p["gap"], F.lit(CONTEXT_CHARS)).rlike(kind.context) if kind.context else F.lit(False)
            score = F.lit(kind.score) + F.when(near, 0.5).otherwise(0.0)
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), (start + F.char_length(p["span"])).alias("end"), score.alias("score"))

        return F.filter(F.transform(placed, span), lambda s: s["score"] >= MIN_SCORE)

    nothing = F.expr("cast(array() as array<struct<start:bigint,rank:int,kind:string,end:bigint,score:double>>)")
    worth = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike(kind.digits)
    return F.when(worth, bind(found, positions)).otherwise(nothing)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with `pii`: spans (start, rank, kind, end, score) by start, then kind.

    A null or empty text has none. An input column named `pii` is replaced. Kinds are searched
    for independently, so spans of two kinds may overlap. Regular expressions propose spans,
    checksums confirm them, and context words before a span raise the score of weak kinds.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("pii", F.array_sort(F.concat(*[spans_of(whole, kind, rank) for rank, kind in enumerate(KINDS)])))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern-only kinds' spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "pii")
    count = lambda name: F.size(F.filter("pii", lambda s: s["kind"] == name)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(listed(F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))
