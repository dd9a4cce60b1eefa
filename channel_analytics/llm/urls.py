"""URL filter: allow and block rules, and a character language model for the URLs that no rule decides."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import stored

#: Characters per gram: the model predicts one character from up to three before it.
ORDER = 4
#: Weight of the shorter context when the longer one is smoothed, in characters seen.
PRIOR = 4.0
#: One URL in so many is kept from training, to calibrate the threshold.
CALIBRATION_FOLD = 5
#: Width of a score bin when the threshold is chosen.
BIN = 0.02


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?`, `#` or the end, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of its text and verdict; null if none fits."""
    found = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*found)


def _grams(url: Column) -> Column:
    """Every run of ORDER characters of the URL, after a start mark and with an end mark."""
    text = F.concat(F.lit("\x02" * (ORDER - 1)), F.coalesce(url, F.lit("")), F.lit("\x03"))
    chars = F.split(text, "")
    # Neighbours are zipped from shifted copies, which stays linear for very long URLs.
    shifted = [F.slice(chars, i + 1, F.greatest(F.size(chars) - (ORDER - 1), F.lit(0))) for i in range(ORDER)]
    joined = shifted[0]
    for other in shifted[1:]:
        joined = F.zip_with(joined, other, lambda a, b: F.concat(a, b))
    return joined


def _gram_weights(grams: DataFrame, training: Column) -> DataFrame:
    """Per gram, the difference of its smoothed log-likelihoods under the accepted and the rejected model.

    A character's probability mixes all context lengths: each context adds its own counts to the
    estimate of the next shorter one, and the shortest falls back to the alphabet.
    """
    counts = stored(
        grams.groupBy("gram").agg(
            F.sum(F.when(training & (F.col("verdict") == "allow"), F.col("copies")).otherwise(0)).alias("allow"),
            F.sum(F.when(training & (F.col("verdict") == "block"), F.col("copies")).otherwise(0)).alias("block"),
        ),
        "grams",
    )
    sums = counts.agg(F.sum("allow"), F.sum("block"), F.count_distinct(F.right("gram", F.lit(1)))).first()
    totals, alphabet = {"allow": sums[0] or 0, "block": sums[1] or 0}, max(sums[2], 1)
    out = counts
    for kind in ("allow", "block"):
        estimate = F.lit(1.0 / alphabet)
        for k in range(1, ORDER + 1):
            seen = F.sum(kind).over(Window.partitionBy(F.right("gram", F.lit(k))))
            context = (
                F.lit(totals[kind])
                if k == 1
                else F.sum(kind).over(Window.partitionBy(F.substring("gram", ORDER - k + 1, k - 1)))
            )
            out = out.withColumn(f"{kind}_{k}", (seen + PRIOR * estimate) / (context + PRIOR))
            estimate = F.col(f"{kind}_{k}")
    return out.select("gram", (F.log(f"allow_{ORDER}") - F.log(f"block_{ORDER}")).alias("weight"))


def _threshold(scores: DataFrame) -> float:
    """The score that best separates labelled URLs kept from training; 0 if a class is absent."""
    bins = scores.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(
        F.sum(F.when(F.col("verdict") == "allow", 1.0).otherwise(0.0)).alias("allow"),
        F.sum(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("block"),
    )
    totals = bins.agg(F.sum("allow"), F.sum("block")).first()
    if not totals[0] or not totals[1]:
        return 0.0
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)  # bins, not URLs: a few hundred rows
    error = F.coalesce(F.sum("allow").over(below), F.lit(0.0)) / totals[0] + 1 - (
        F.coalesce(F.sum("block").over(below), F.lit(0.0)) / totals[1]
    )
    best = bins.select("bin", error.alias("error")).orderBy("error", F.abs("bin")).first()
    return best["bin"] * BIN


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    `pages` has page_id and url; other columns are ignored. The longest fitting rule decides. URLs without a
    rule are judged by two character models, learnt from all URLs that rules allow and block: a URL is
    allowed if the difference of its log-likelihoods per character reaches the calibrated threshold.
    Returns page_id, host, path, rule (null if none fits), verdict and score.

    A null URL, or one without `://`, has an empty host and path, fits no rule and is judged as the text it
    is. Repeated rows are judged alike; without labelled URLs of both kinds every score is compared with 0.
    """
    urls = pages.groupBy("url").agg(F.count("*").alias("copies"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = urls.select("url", "copies", host.alias("host"), path.alias("path"))
    ruled = match_rule(F.col("host"), F.col("path"), rules)
    urls = stored(
        urls.withColumn("ruled", ruled).select(
            F.monotonically_increasing_id().alias("url_no"),
            "url",
            "copies",
            "host",
            "path",
            "ruled.rule",
            "ruled.verdict",
        ),
        "urls",
    )
    # By the URL itself, so that the model is the same however the table is partitioned.
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLD)) == 0
    grams = urls.select(
        "url_no", "copies", "verdict", held_out.alias("held_out"), F.explode(_grams(F.col("url"))).alias("gram")
    )
    weights = _gram_weights(grams, ~F.col("held_out"))
    scores = stored(
        grams.select("url_no", "gram").join(weights, "gram").groupBy("url_no").agg(F.round(F.avg("weight"), 9).alias("score")),
        "scores",
    )
    scored = urls.join(scores, "url_no", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    threshold = _threshold(scored.filter(held_out & F.col("verdict").isNotNull()))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    judged = scored.select("url", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
    return (
        pages.select("page_id", F.col("url").alias("page_url"))
        .join(judged, F.col("page_url").eqNullSafe(F.col("url")))
        .select("page_id", "host", "path", "rule", "verdict", "score")
    )
