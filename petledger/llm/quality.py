"""Quality rules, judged once and kept as a ledger of bits.

Every rule is evaluated for every document, and the ledger keeps the
measurements and one failure bit per rule. A policy is a named set of rules;
applying one, comparing two or asking what a single rule costs reads only the
ledger, never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text import let, read_table, words

#: Words in a window; a power of two.
WINDOW = 8



def _rules() -> dict[str, Column]:
    per_cent = lambda part, whole, most: 100 * F.col(part) > most * F.col(whole)
    return {
        "few_words": F.col("n_words") < 20,
        "repeated_passages": per_cent("n_repeat_words", "n_words", 30),
        "many_symbols": per_cent("n_symbols", "n_words", 20),
        "repeated_lines": per_cent("n_dup_lines", "n_lines", 50),
        "shouting": per_cent("n_capitals", "word_chars", 50),
    }


#: Policy name -> the rules that reject under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "standard": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "shouting"),
}


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of words that occurs at least twice."""

    def covered(at: Column) -> Column:
        """``at``: the windows as (hash, place), sorted."""
        twice = F.filter(
            at,
            lambda x, i: F.coalesce(x["h"] == F.get(at, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(at, i + 1)["h"], F.lit(False)),
        )
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            start,
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    def widened(windows: Column, by: int) -> Column:
        """Each window joined to the one that starts where it ends."""
        return let(windows, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + by))))

    windows, width = hashes, 1
    while width < WINDOW:
        windows, width = widened(windows, width), 2 * width
    windows = F.slice(windows, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    placed = lambda w: F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(placed(w), covered))
    )


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements that the rules judge, one pass over each whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumns({"_words": words(text), "_lines": F.transform(lines, lambda x: F.xxhash64(x))})
        .withColumn("_hashes", F.transform("_words", lambda x: F.xxhash64(x)))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_hashes")).cast("long"),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
            }
        )
        .drop("_words", "_lines", "_hashes")
    )


def judge(docs: DataFrame) -> DataFrame:
    """The ledger: ``docs`` with its measurements and ``failures``, a bit for each failed rule.

    A null text counts as an empty one, which fails for its few words. Rows
    are judged one by one, so repeated rows get equal entries and an empty
    table gives an empty ledger. Columns of ``docs`` named like a measurement
    are replaced.
    """
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failed in enumerate(_rules().values())]
    return measure(docs).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def mask(policy: str) -> int:
    """The bits of the policy's rules."""
    names = list(_rules())
    return sum(1 << names.index(x) for x in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) != 0


def keep_good(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns as they were."""
    text = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return judge(text).where(~fails(policy)).select("_row.*")


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only): documents that fail each rule of the policy, and those that no other rule would reject.

    Counts the distinct patterns of bits first, so all further work is on a few rows.
    """
    held = F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long"))
    patterns = ledger.groupBy(held.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    names = list(_rules())
    rules = F.array(*[F.struct(F.lit(x).alias("rule"), F.lit(1 << names.index(x)).cast("long").alias("bit")) for x in POLICIES[policy]])
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("long")
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"), total(F.col("bits") == F.col("bit")).alias("only"))
    )


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, and whether the base rules and the standard policy let it through."""
    ledger = judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("standard")).alias("kept"), "failures",
    )
