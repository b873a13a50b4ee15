"""Personal data in texts: known formats, and identifiers that stand where known ones do.

Mail and network addresses, card and phone numbers are found by their format.
They seed a search for identifiers without a known format: the words before a
seed make a pattern, and the other tokens with digits that follow the same
pattern are its instances. Patterns and instances score each other for a few
rounds: a pattern is worth the mean of its instances, an instance what its
patterns are worth. Tokens that follow a pattern of high score are personal
data as well. Tokens of few digits are mostly plain numbers, so they need a
pattern that scores higher still with all of them among its instances.

The words before a token are read across earlier identifiers, so every item of
a list has the context of the first.

Everything is built-in functions on columns. Spans are counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text import let, read_table
from petledger.operators.joins import materialize

#: Kind -> format. Matching starts at the beginning of a run of fitting characters or where the last match ended, which finds the same and never reads a run twice.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A token that may identify someone: letters, digits and hyphens with at least one digit.
TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+(?:-[A-Za-z]++)*+-?[0-9])[A-Za-z0-9](?:-?[A-Za-z0-9])*+"
#: Digits of a token that any announcing pattern decides on, at least; for others the pattern must be sure.
DIGITS = 6
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"

#: Rounds of scoring, the score a pattern needs, the score of a sure one, and the different seeds that it needs.
ROUNDS, SCORE, SURE, SEEDS = 3, 0.6, 0.9, 5


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first, as (start, end, value, before); ``before`` ends the text before it, without earlier matches."""

    def placed(matches: Column, gaps: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            gap, value = F.get(gaps, i), F.get(matches, i)
            start = done["at"] + F.length(gap)
            end = start + F.length(value)
            before = F.right(F.concat(done["before"], F.lit(" "), F.right(gap, F.lit(60))), F.lit(60))
            one = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))
            return F.struct(end.alias("at"), before.alias("before"), F.concat(done["found"], F.array(one)).alias("found"))

        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(_FOUND).alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, add, lambda x: x["found"])

    none = F.array().cast(_FOUND)
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.when(F.size(m) == 0, none).otherwise(let(F.split(text, pattern), lambda gaps: placed(m, gaps))),
    )


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _contexts(before: Column) -> Column:
    """The last word before a token, and the last two, passing over addresses and words with digits."""
    plain = F.regexp_replace(F.lower(before), r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", " ")
    last = [F.regexp_extract(plain, rf"({x}\p{{L}}++)\P{{L}}*+\z", 1) for x in ("", r"(?<!\p{L})\p{L}++\P{L}++")]
    return F.array_distinct(F.filter(F.array(last[0], F.regexp_replace(last[1], r"\P{L}+", " ")), lambda x: x != ""))


def find_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` of known formats and ``tokens`` that have none, as (start, kind, end, value, contexts), and the text's ``_digest``."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def described(kind: int, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"), x["value"].alias("value"),
            _contexts(x["before"]).alias("contexts"),
        ))

    def valid(i: int, kind: str) -> Column:
        return described(i, F.filter(located(text, FORMATS[kind]), lambda x: _valid(kind, x["value"])))

    spans = F.sort_array(F.concat(*[valid(i, kind) for i, kind in enumerate(FORMATS)]))
    free = lambda x: ~F.exists("spans", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    return docs.withColumns({"spans": spans, "_digest": F.md5(text.cast("binary"))}).withColumn("tokens", F.filter(described(len(FORMATS), located(text, TOKEN)), free))


def _few_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")) < DIGITS


def learn(found: DataFrame) -> DataFrame:
    """(pattern, few): contexts that announce personal data, from the ``spans`` and ``tokens`` of all texts.

    ``few`` tells whether a row holds for tokens of few digits or for the others.
    """
    each = found.select(F.explode(F.concat("spans", "tokens")).alias("x"))
    edges = materialize(
        each.select(F.explode("x.contexts").alias("pattern"), "x.value", (F.col("x.kind") < len(FORMATS)).cast("double").alias("seed")).distinct(),
        "patterns",
    )
    usual = _announcing(edges.where((F.col("seed") == 1) | ~_few_digits(F.col("value"))), SCORE)
    both = usual.withColumn("few", F.lit(False)).union(_announcing(edges, SURE).withColumn("few", F.lit(True)))
    return materialize(both, "announcing-patterns")


def _announcing(edges: DataFrame, least: float) -> DataFrame:
    """(pattern): those worth ``least`` after some rounds of scoring ``edges`` (pattern, value, seed)."""
    values = edges.select("value", F.col("seed").alias("score")).distinct()
    for left in reversed(range(ROUNDS)):
        patterns = edges.join(values, "value").groupBy("pattern").agg(F.avg("score").alias("worth"), F.sum("seed").alias("seeds"))
        if left:
            values = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.avg("worth")).alias("score"))
    return patterns.where((F.col("worth") >= least) & (F.col("seeds") >= SEEDS)).select("pattern")


def discover(found: DataFrame, seen: DataFrame) -> DataFrame:
    """``found`` with the tokens that follow a pattern learnt from ``seen`` added to its ``spans``.

    ``seen`` has the ``_digest``, ``spans`` and ``tokens`` of all texts that
    have any. Tokens meet the patterns in a join and return to their texts by
    digest, so there may be any number of patterns.
    """
    tokens = seen.select("_digest", F.explode("tokens").alias("token")).withColumns(
        {"pattern": F.explode("token.contexts"), "few": _few_digits(F.col("token.value"))}
    )
    following = tokens.join(learn(seen), ["pattern", "few"], "left_semi").groupBy("_digest").agg(F.collect_set("token").alias("_more"))
    spans = F.when(F.col("_more").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", "_more")))
    return found.join(following, "_digest", "left").withColumn("spans", spans).drop("tokens", "_digest", "_more")


def find_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``spans`` of personal data as (start, kind, end, value, contexts), sorted.

    ``kind`` numbers the formats; the number after theirs stands for
    identifiers found by context. Spans of different kinds may overlap. Null
    and empty texts have none. Rows are judged one by one with the same
    patterns, so repeated rows get equal spans; an empty table gives no rows.
    Earlier ``spans`` and ``tokens`` columns are replaced.
    """
    found = materialize(find_formats(docs).drop("text"), "formats")
    return discover(found, found)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; all rows and other columns stay."""
    seen = find_formats(docs.select("text")).where("size(spans) + size(tokens) > 0").select("_digest", "spans", "tokens")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    found = discover(find_formats(rows), materialize(seen, "formats"))
    tags = F.array(*[F.lit(f"[{x}]") for x in (*FORMATS, "identifier")])

    def add(done: Column, x: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, x["start"] - done["at"])
        new = F.concat(done["parts"], F.array(between, F.get(tags, x["kind"])))
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"), F.when(x["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate("spans", start, add, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(F.col("text"), d["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, whole).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def documents_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by format, and where it stands."""
    found = find_private_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(x) for x in (*FORMATS, "identifier")])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda x: x["kind"] < len(FORMATS))
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(FORMATS)],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
