"""Allow and block lists for URLs, matched by hashed host and path expressions.

A URL is expanded into expressions: each host suffix that begins at a label, with
each beginning of the path.  Only as many labels and characters as some rule has
are tried, so the number of expressions follows the rules and not the URL.  They
meet the rules by an equi-join on a short prefix of their digests; the full digest
then confirms a match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that expressions and rules are joined on.
PREFIX_DIGITS = 8


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL column; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(F.col(url), F.instr(url, "://") + 3, F.length(url)), "#", 1))
    rest = F.substring_index(rest, "?", 1)
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def expression_digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def keyed_rules(rules: DataFrame) -> DataFrame:
    """``rule, verdict, rank`` with the digest of each distinct rule; of a rule that is listed both ways, ``block`` counts."""
    rows = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    digest, text = expression_digest(F.col("host"), F.col("path")), F.concat("host", "path")
    return rows.select(
        digest.alias("rule_digest"), F.left(digest, F.lit(PREFIX_DIGITS)).alias("key"),
        F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"), text.alias("rule"), "verdict").alias("hit"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """All columns of ``pages``, then ``host, path, rule, verdict``; columns of these names are replaced.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``).  A rule fits its host
    and all subdomains, if the URL's path starts with the rule's.  The rule with the
    most characters decides, then the one with the longer host.  URLs that no rule
    fits get a null ``rule`` and the ``default``.  Null URLs and those without
    ``://`` have an empty host and path.  Repeated rows are judged alike, and rules
    with a null part fit nothing.  Each different host and path is expanded once.
    """
    host, path = host_and_path(url_col)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    # Lengths that rules have: few numbers, however many rules there are.
    sizes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("characters")).first()
    if not sizes.labels or not sizes.characters:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    labels = F.size(F.split("host", r"\."))
    suffixes = F.array(*[F.when(labels >= n, F.substring_index("host", ".", -n)) for n in sorted(sizes.labels)])
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(sizes.characters)])
    every = split.select("host", "path").distinct().select("host", "path", F.explode(F.array_compact(suffixes)).alias("suffix"))
    every = every.select("host", "path", "suffix", F.explode(F.array_compact(starts)).alias("start"))
    digest = expression_digest(F.col("suffix"), F.col("start"))
    met = every.select("host", "path", digest.alias("digest"), F.left(digest, F.lit(PREFIX_DIGITS)).alias("key")).join(keyed_rules(rules), "key")
    decided = met.where("digest = rule_digest").groupBy("host", "path").agg(F.max("hit").alias("hit"))
    return split.join(decided, ["host", "path"], "left").select(
        *[c for c in kept], "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
