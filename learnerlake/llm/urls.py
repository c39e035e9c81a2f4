"""URL filters: rules indexed by their rarest literal token.

Every rule names tokens that a matching URL must contain.  The one that is
rarest among the URLs at hand becomes the rule's index entry; a URL's own tokens
then fetch candidate rules, and only these run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A pattern over host and path, and the tokens (a-z, 0-9) that any match contains."""

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    site: bool = False  # names a host and a path; such rules overrule the others


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all subdomains, and the paths that start with ``path``."""
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    tokens = re.findall("[a-z0-9]+", host)
    # The path's last token may go on in the URL, unless something ends it here.
    tokens += re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return Rule(host + path, pattern, verdict, tuple(tokens), True)


def host_word_rule(word: str) -> Rule:
    """Block hosts with ``word`` between dots or hyphens."""
    return Rule(word, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", "block", (word,))


#: Words that hosts of unwanted sites carry.
UNWANTED = tuple(map(host_word_rule, ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "xxx")))


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or a text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def site_rules(listed: DataFrame) -> DataFrame:
    """Rules for ``judge_urls`` from a table of ``host``, ``path`` and ``verdict``, one site rule for each row.

    A null or empty path stands for the whole site.  Rows without a host or a verdict make no rule, and
    of rows that name one host and path the greatest verdict counts (block before allow).
    """
    host, path = F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))
    escaped = lambda text: F.regexp_replace(text, r"([\\^$.|?*+()\[\]{}])", r"\\$1")
    site_ends = F.when(F.col("path") == "", F.lit("(?:/|$)")).otherwise(F.lit(""))
    tokens = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = listed.where("host is not null and verdict is not null").groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    return rows.select(
        F.concat("host", "path").alias("name"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), escaped("host"), escaped("path"), site_ends).alias("pattern"),
        "verdict",
        F.lit(True).alias("site"),
        F.array_union(tokens("host", "[a-z0-9]+"), tokens(F.lower("path"), "[a-z0-9]+(?=[^a-z0-9])")).alias("tokens"),
    )


def rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    """A short list of rules as a table."""
    rows = [
        F.struct(
            F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict"),
            F.lit(r.site).alias("site"), F.array(*map(F.lit, r.tokens)).alias("tokens"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] | DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Every row with ``host``, ``path``, ``rule``, ``pattern_rule`` and ``verdict``.

    ``rules`` are a short list or a table of any size with the columns of ``site_rules``.

    The longest site rule that fits decides (of two equally long ones, the last
    by name); without one, a pattern rule; without that, ``default``.  Each
    distinct URL is judged once, however many rows have it.  A null URL fits no
    rule.  Columns of the input with the names of results are replaced.
    """
    results = ["host", "path", "rule", "pattern_rule", "verdict"]
    pages = pages.drop(*results)
    host, path = url_parts("url")
    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    target = F.concat(host, path)
    words = urls.select("url", target.alias("target"), F.explode(F.array_distinct(F.split(F.lower(target), "[^a-z0-9]+"))).alias("token"))

    table = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    entries = table.select("name", F.explode("tokens").alias("token"))
    common = words.join(entries.select("token").distinct(), "token").groupBy("token").count()
    index = entries.join(common, "token", "left").groupBy("name").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token")
    )
    candidates = words.join(index.join(table, "name"), "token").where("target rlike pattern")
    best = lambda site: F.max(F.when(F.col("site") == site, F.struct(F.length("name"), "name", "verdict")))
    found = candidates.groupBy("url").agg(best(True).alias("_site"), best(False).alias("_other"))
    joined = pages.join(found.withColumnRenamed("url", "_url"), F.col(url) == F.col("_url"), "left")
    host, path = url_parts(url)
    return joined.select(
        *pages.columns,
        host.alias("host"),
        path.alias("path"),
        F.col("_site.name").alias("rule"),
        F.col("_other.name").alias("pattern_rule"),
        F.coalesce("_site.verdict", "_other.verdict", F.lit(default)).alias("verdict"),
    )
