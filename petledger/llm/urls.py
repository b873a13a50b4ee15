"""Filtering URLs by host rules and a character language model.

Rules decide the URLs they cover. For the rest, two Markov models of variable
order, one of accepted URLs and one of rejected ones, tell how much better a URL
fits one or the other, for each of its characters. A character's probability
is smoothed with that after the next shorter context, down to an even chance.

The whole host and path are scored. The models learn from each decided URL
without the part that its rule tested: a model that saw it would only repeat
the rules beyond their reach.
Digits all read as 0: numbers in URLs are ids and dates, which say nothing about
the next URL. That leaves far fewer different URLs to score.

For each string of characters the model stores how much its log-likelihood
ratio differs from that of the string without its first character. The sum over
all strings in a URL that the model holds is therefore the ratio at the
longest known context of each character: one join and one sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text import read_table
from petledger.operators.joins import materialize

#: (host, path) -> whether URLs there are allowed. They hold for subdomains too, and the longest one counts.
RULES = {("net", "/"): False, ("example.net", "/en/"): True, ("example.com", "/de/"): False, ("org", "/fr/"): True}

#: Characters of context at most, weight of the shorter context, and pages that a string in the model is seen on at least.
ORDER, SMOOTHING, SEEN = 4, 2.0, 2
#: One in so many decided URLs is held out to set the threshold, which may reject this share of the accepted pages.
HELD_OUT, LOSS = 5, 0.01

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The URL's host in lower case and its path; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _covering(host: Column, path: Column, rules: dict[tuple[str, str], bool]) -> list[tuple[Column, str, str]]:
    """Whether each rule covers the URL, with the rule's host and path, longest first."""
    longest_first = sorted(rules, key=lambda x: -len("".join(x)))
    return [(((host == h) | host.endswith(f".{h}")) & path.startswith(p), h, p) for h, p in longest_first]


def matching_rule(host: Column, path: Column, rules: dict[tuple[str, str], bool]) -> Column:
    """The longest rule that covers the URL, or null."""
    return F.coalesce(*[F.when(c, F.lit(h + p)) for c, h, p in _covering(host, path, rules)], F.lit(None).cast("string"))


def _untested(host: Column, path: Column, rules: dict[tuple[str, str], bool]) -> Column:
    """The URL without what its rule tested, but for the slash between host and path; null without a rule."""
    rest = lambda h, p: F.concat(F.left(host, F.length(host) - len(h)), F.substring(path, max(len(p), 1), 2**31 - 1))
    return F.coalesce(*[F.when(c, rest(h, p)) for c, h, p in _covering(host, path, rules)], F.lit(None).cast("string"))


def _read(url: Column) -> Column:
    return F.translate(url, "123456789", "0" * 9)


def _strings(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for every string of 1 to ``ORDER`` + 1 characters in its ``url``."""
    ends = F.explode(F.sequence(F.lit(1), F.length("url")))
    lengths = F.explode(F.sequence(F.lit(1), F.least(F.lit(ORDER + 1), F.col("at"))))
    placed = urls.where("length(url) > 0").withColumn("at", ends).withColumn("n", lengths)
    return placed.withColumn("string", F.expr("substring(url, at - n + 1, n)")).drop("at")


def fit(urls: DataFrame) -> DataFrame:
    """(string, gain): the model of ``urls`` (url, accepted, pages), ``pages`` being how many have the URL.

    ``gain`` is positive where accepted URLs are likelier. The model keeps every
    string seen on ``SEEN`` pages; a string is never commoner than its end, so
    the ends of those kept are kept too.
    """
    counts = _strings(urls).groupBy("n", "string").agg(
        F.sum(F.when(F.col("accepted"), F.col("pages")).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("pages"))).alias("no"),
    )
    kept = materialize(counts.where(F.col("yes") + F.col("no") >= SEEN), "url-strings")
    context = F.expr("left(string, n - 1)")
    totals = kept.groupBy("n", context.alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    known = kept.withColumn("context", context).join(totals, ["n", "context"])
    even = F.lit(1 / 256)
    chance = lambda c, shorter: (F.col(c) + SMOOTHING * shorter) / (F.col(f"all_{c}") + SMOOTHING)
    levels = []
    for n in range(1, ORDER + 2):
        level = known.where(F.col("n") == n)
        if levels:
            below = levels[-1].select(F.col("string").alias("end"), F.col("p_yes").alias("s_yes"), F.col("p_no").alias("s_no"))
            level = level.join(below, F.expr("substring(string, 2)") == F.col("end"))
        else:
            level = level.withColumns({"s_yes": even, "s_no": even})
        chances = {f"p_{c}": chance(c, F.col(f"s_{c}")) for c in ("yes", "no")}
        levels.append(level.withColumns(chances).select("string", "p_yes", "p_no", "s_yes", "s_no"))
    ratio = F.log(F.col("p_yes") / F.col("p_no")) - F.log(F.col("s_yes") / F.col("s_no"))
    return materialize(reduce(DataFrame.unionByName, levels).select("string", ratio.alias("gain")), "url-model")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls``, whose ``url`` must be distinct, with ``score``: the log-likelihood ratio for each character, 0 for an empty URL."""
    gains = (
        _strings(urls.select("url"))
        .join(model, "string")
        .groupBy("url").agg((F.sum("gain") / F.length("url")).alias("score"))
    )
    return urls.join(gains, "url", "left").na.fill(0.0, ["score"])


def _threshold(scored: DataFrame) -> float:
    """The score that all but ``LOSS`` of the accepted URLs reach, or midway to the rejected ones if those lie lower."""
    rounded = F.round("score", 3)  # which bounds how many different values are counted
    quantile = lambda accepted, share: F.percentile(F.when(F.col("accepted") == accepted, rounded), F.lit(share), F.col("pages"))
    low, high = scored.agg(quantile(True, LOSS), quantile(False, 1 - LOSS)).first()
    if low is None:
        return float("-inf")
    return low if high is None else min(low, (low + high) / 2)


def filter_urls(pages: DataFrame, rules: dict[tuple[str, str], bool] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``, which is allow or block.

    URLs that differ only in digits are scored once, however many pages share them. URLs without
    a rule are blocked when their score is below the threshold, and allowed if
    the rules decide no URL to learn from. Null and empty URLs and URLs
    without ``://`` have no characters to score and are judged like a score of
    0. Repeated rows stay; an empty table gives no rows. Columns of those
    names are replaced.
    """
    rules = rules or RULES
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([h + p for (h, p), good in rules.items() if good])
    pages = pages.drop("score").withColumn("_url", _read(F.concat("host", "path")))
    untested = _read(_untested(F.col("host"), F.col("path"), rules))
    each = pages.groupBy("_url", untested.alias("url"), allowed.alias("accepted"))
    urls = materialize(each.agg(F.count(F.lit(1)).alias("pages")), "urls")
    ruled = urls.where("accepted is not null").groupBy("url", "accepted").agg(F.sum("pages").alias("pages"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    scoring = urls.select(F.col("_url").alias("url")).union(ruled.where(held_out).select("url")).distinct()
    scored = materialize(score(scoring, fit(ruled.where(~held_out))), "url-scores")
    least = _threshold(ruled.where(held_out).join(scored, "url"))
    verdict = F.when(F.col("rule").isNotNull(), allowed).otherwise(F.col("score") >= F.lit(least))
    joined = pages.join(scored.withColumnRenamed("url", "_url"), "_url").drop("_url")
    return joined.withColumn("verdict", F.when(verdict, "allow").otherwise("block"))


def pages_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """The rule or model verdict on every page's URL."""
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
