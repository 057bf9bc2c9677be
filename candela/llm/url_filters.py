"""URL filters: explicit rules, and path templates learned from what the rules say about a host's other pages.

Rules name a host and the start of a path.  Pages that no rule covers are judged by
a tree of path templates for each host, built with built-in functions only:

1. A path segment that fills a good share of its level of the host's paths stays as it
   is; all others, such as article numbers, become the wildcard ``*``.
2. Branches that differ in one segment are merged where the labels of their pages
   don't tell them apart, by a test of two proportions.
3. A template is rejected where most of its labelled pages are bad.  The share is
   smoothed: a few labels count little, and pages without a label count as slightly good.

The rules supply the labels: pages that they block are bad, pages that they allow are
good.  All groups are added up before they are shuffled, so one host may hold any share
of the pages.  Null URLs and those without ``://`` have an empty host and path.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
LITERAL_SHARE, LITERAL_PAGES = 0.05, 5
# Two branches are merged if their shares of bad pages are fewer standard errors apart than this.
MERGE_BELOW = 2.0
PRIOR_PAGES, UNLABELLED_WEIGHT, REJECT_ABOVE = 2.0, 0.1, 0.5
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path before any query or fragment."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path to verdict) that covers a URL, and its verdict; NULL where none does.

    A rule covers its host and all subdomains, and every path that starts with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the longest is tested first, as it wraps the others
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def with_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path) plus ``template``: the path with its variable segments as ``*``."""
    split = urls.withColumn("_segments", F.split("path", "/"))
    segments = (split.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.first("_segments").alias("_segments"))
                .select("host", "n", F.posexplode("_segments").alias("level", "segment")))
    totals = segments.groupBy("host", "level").agg(F.sum("n").alias("total"))
    common = segments.groupBy("host", "level", "segment").agg(F.sum("n").alias("n")).where(F.col("n") >= LITERAL_PAGES)
    # At most 1 / LITERAL_SHARE segments on each level of a host.
    literal = (common.join(totals, ["host", "level"]).where(F.col("n") >= LITERAL_SHARE * F.col("total"))
               .groupBy("host").agg(F.collect_set(F.concat_ws(":", "level", "segment")).alias("_literal")))
    known = lambda segment, level: F.coalesce(F.array_contains("_literal", F.concat_ws(":", level, segment)), F.lit(False))
    general = F.transform("_segments", lambda segment, level: F.when((segment == "") | known(segment, level), segment).otherwise("*"))
    return split.join(literal, "host", "left").withColumn("template", F.array_join(general, "/")).drop("_segments", "_literal")


def template_badness(urls: DataFrame) -> DataFrame:
    """(host, template, badness): the smoothed share of bad pages, from ``urls`` (host, template, bad), where ``bad`` may be NULL."""
    counts = [F.count_if("bad").alias("bad"), F.count("bad").alias("labelled"), F.count(F.lit(1)).alias("n")]
    branches = urls.groupBy("host", "template").agg(*counts).withColumn(
        "parent", F.regexp_replace("template", r"[^/]+((/\*)*/?)$", r"\*$1"))
    summed = [F.sum(c).alias(f"all_{c}") for c in ("bad", "labelled", "n")]
    joined = branches.join(branches.groupBy("host", "parent").agg(*summed), ["host", "parent"])
    others, other_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
    share = F.try_divide("all_bad", "all_labelled")
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), others)))
    apart = F.abs(F.try_divide("bad", "labelled") - F.try_divide(other_bad, others))
    merged = F.coalesce(apart <= MERGE_BELOW * error, F.lit(False))  # a branch without labels is left to itself
    total = lambda name: F.when(merged, F.col(f"all_{name}")).otherwise(F.col(name))
    weight = total("labelled") + UNLABELLED_WEIGHT * (total("n") - total("labelled")) + PRIOR_PAGES
    return joined.select("host", "template", (total("bad") / weight).alias("badness"))


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``template``, ``badness`` and ``verdict`` (block or allow).

    The verdict is that of the longest rule that covers the URL, else that of its
    path template.  Existing columns of these names are replaced.
    """
    made = ["host", "path", "rule", "template", "badness", "verdict"]
    host, path = host_and_path(F.col(url))
    parsed = pages.select(*[c for c in pages.columns if c not in made], host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    ruled = with_templates(parsed.withColumns({"rule": rule, "verdict": verdict}))
    badness = template_badness(ruled.select("host", "template", (F.col("verdict") == BLOCK).alias("bad")))
    learned = F.when(F.col("badness") > REJECT_ABOVE, BLOCK).otherwise(ALLOW)
    return ruled.join(badness, ["host", "template"], "left").withColumn("verdict", F.coalesce("verdict", learned))
