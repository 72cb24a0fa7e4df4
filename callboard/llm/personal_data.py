"""Find and mask personal data in texts.

Regular expressions propose spans, checks confirm them (digit counts, address
ranges, the Luhn and mod-97 checksums), and words just before a span raise its
score.  Kinds that are certain by their form (email, ip, card, phone) are kept
whatever their score; the others need a score of at least ``KEEP_FROM``.

Spark has no function that returns where a pattern matched, so positions come
from the pieces between the matches: their lengths add up.  All of it is one
projection of Spark expressions; no row leaves its task.

Positions count code points; ends are exclusive.  Null texts count as empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.text import cut_out, folded_list, let, read_corpus, whole_text

KEEP_FROM = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4


def digits_of(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment cards: every second digit from the right counts double."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.split(F.translate(F.reverse(digits), "0123456789", "0246813579"), "")
    picked = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.get(doubled, i)))
    return F.aggregate(picked, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0))) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The checksum of international account numbers: letters count 10 to 35, remainder 1."""
    plain = F.regexp_replace(account, "[ -]", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (F.when(value < 10, rest * 10).otherwise(rest * 100) + value) % 97

    chars = F.array_remove(F.split(moved, ""), "")
    return F.aggregate(chars, F.lit(0), step) == 1


def digit_count_between(least: int, most: int):
    return lambda span: F.length(digits_of(span)).between(least, most)


def is_address(span: Column) -> Column:
    return span.rlike("^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\\.|$)){4}$")


#: Characters in an international account number, by the country code it starts with.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Two letters and two digits at the start of a word; group 1 is the account number from there.

    It ends where its country's numbers end, whatever follows.  For codes
    without a known length it takes all groups that follow.
    """
    def of_length(n: int, codes: str) -> str:
        rest = f"[\\x20-]?[A-Z0-9]{{{n % 4}}}" if n % 4 else ""
        return f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:[\\x20-]?[A-Z0-9]{{4}}){{{n // 4 - 1}}}{rest}"

    known = "|".join(of_length(n, codes) for n, codes in ACCOUNT_LENGTHS.items())
    codes = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{codes})[A-Z]{{2}}[0-9]{{2}}(?:[\\x20-]?[A-Z0-9]{{4}}){{2,7}}(?:[\\x20-]?[A-Z0-9]{{1,3}})?\\b"
    return f"\\b(?=[A-Z]{{2}}[0-9]{{2}})(?=({known}|{other}))[A-Z0-9]{{4}}"


@dataclass(frozen=True)
class Kind:
    """One sort of personal data.

    ``hint`` lists plain characters, one of which every match holds or follows;
    texts without any of them are not searched.  ``context`` lists lower-case
    words that raise the score.

    With ``ahead``, the pattern matches only that many characters and looks
    ahead to the span, its group 1, so that a refused span hides none within it.
    """

    name: str
    pattern: str
    score: float
    confirm: object = None
    hint: str | None = None
    context: tuple[str, ...] = field(default=())
    certain: bool = False
    ahead: int | None = None


# Possessive quantifiers and look-behinds keep matching linear in the text and
# free of recursion.  They find the same spans as the plain patterns, since the
# character after a quantified class never belongs to that class.
KINDS = [
    Kind("email",
         "(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
         0.9, hint="@", context=("mail", "contact", "write"), certain=True),
    Kind("ip", "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}", 0.6, confirm=is_address, hint=".",
         context=("ip", "address", "host", "server"), certain=True),
    # A run of digits with single separators, taken whole; 14 to 19 digits.
    Kind("card", "(?<![0-9])(?<![0-9][\\x20-])[0-9](?:[\\x20-]?[0-9]){13,18}+(?![\\x20-]?[0-9])",
         0.8, confirm=lambda span: passes_luhn(digits_of(span)),
         context=("card", "visa", "credit", "payment"), certain=True),
    Kind("phone", "\\+[0-9][\\x20().0-9-]+[0-9]", 0.7, confirm=digit_count_between(10, 15), hint="+",
         context=("phone", "call", "tel", "mobile"), certain=True),
    Kind("iban", account_pattern(), 0.8, confirm=passes_mod_97, context=("iban", "account", "bank"), ahead=4),
    Kind("secret", "(?<=[=:][\\x20]?[\"'])[A-Za-z0-9_+/-]{20,}+=*(?=[\"'])", 0.2,
         confirm=lambda span: span.rlike("[0-9]") & span.rlike("[A-Za-z]"), hint="=:",
         context=("token", "key", "secret", "password")),
]

SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def spans_of_kind(text: Column, rank: int, kind: Kind) -> Column:
    """Array of the confirmed spans of one kind."""
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def located(hits: Column) -> Column:
        def steps(between: Column) -> Column:
            return F.transform(hits, lambda hit, i: F.struct(
                F.char_length(F.get(between, i)).alias("gap"), F.char_length(hit).alias("length"),
                (F.coalesce(kind.confirm(hit), F.lit(False)) if kind.confirm else F.lit(True)).alias("ok"),
                scored(F.get(between, i)).alias("score")))

        def scored(before: Column) -> Column:
            near = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
            helps = near.rlike("(?<![a-z])(?:" + "|".join(kind.context) + ")")
            return F.least(F.lit(1.0), F.lit(kind.score) + F.when(helps, CONTEXT_BONUS).otherwise(0.0))

        def add(acc: Column, x: Column) -> tuple[dict[str, Column], Column, Column]:
            start = acc["at"] + x["gap"]
            end = start + x["length"]
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind.name).alias("kind"), x["score"].alias("score"))
            keep = x["ok"] if kind.certain else x["ok"] & (x["score"] >= KEEP_FROM)
            if kind.ahead:
                keep = keep & (start >= acc["free_from"])
            at = start + kind.ahead if kind.ahead else end
            return {"at": at, "free_from": F.when(keep, end).otherwise(acc["free_from"])}, keep, span

        found = folded_list(let(F.split(text, kind.pattern, -1), steps),
                            {"at": F.lit(0), "free_from": F.lit(0)}, SPAN, add)
        return F.when(F.size(hits) == 0, none).otherwise(found)

    search = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.ahead else 0)), located)
    if not kind.hint:
        return search
    return F.when(reduce(or_, [F.contains(text, F.lit(c)) for c in kind.hint]), search).otherwise(none)


def personal_spans(text: Column, kinds: list[Kind] = KINDS) -> Column:
    """All spans of a text, by start, then by the order of ``kinds``."""
    return F.sort_array(F.concat(*[spans_of_kind(text, i, k) for i, k in enumerate(kinds)]))


def with_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data",
                       kinds: list[Kind] = KINDS) -> DataFrame:
    """Add column ``into``: the spans of personal data in each text."""
    return docs.withColumn(into, personal_spans(whole_text(text_col), kinds))


def masked_text(text: Column, spans: Column) -> Column:
    """The text with ``<KIND>`` in place of each span; overlapping spans share the first's mark."""
    def add(acc: Column, s: Column) -> tuple[dict[str, Column], Column, Column]:
        kept = F.struct(acc["at"].alias("start"), (s["start"] - acc["at"]).alias("length"), s["kind"].alias("kind"))
        return {"at": F.greatest(acc["at"], s["end"])}, s["start"] >= acc["at"], kept

    def joined(kept: Column) -> Column:
        """The pieces between spans, each with the mark of the span after it."""
        marked = F.transform(F.arrays_zip(cut_out(text, kept).alias("piece"), kept.alias("before")), lambda x: F.concat(
            x["piece"], F.lit("<"), F.upper(x["before"]["kind"]), F.lit(">")))
        return F.concat(F.array_join(marked, ""), F.substr(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1))

    return let(folded_list(spans, {"at": F.lit(0)}, "struct<start:int,length:int,kind:string>", add), joined)


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """Replace personal data in ``text_col``; null texts stay null, other columns as they are."""
    text = F.col(text_col)
    masked = let(personal_spans(whole_text(text_col), kinds),
                 lambda s: F.when(F.size(s) == 0, text).otherwise(masked_text(text, s)))
    return docs.withColumn(text_col, masked)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how many spans of each certain kind, and where all spans lie.

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the digest of that
    list for the certain kinds alone.
    """
    docs = with_personal_data(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.col("personal_data")
    certain = [k.name for k in KINDS if k.certain]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def named(name: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return docs.select(
        "doc_id", *[named(name) for name in certain],
        F.sha2(listed(F.filter(found, lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
        listed(found).alias("spans"))
