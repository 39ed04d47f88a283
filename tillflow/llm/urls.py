"""Judge URLs against host and path rules by hashed lookup expressions.

A URL is expanded into every pair of a host suffix and a path prefix, each pair
is looked up by a short hash prefix in the rule list, and the hits are
confirmed on the full digest and on the rest of the rule's path. The rule list
may therefore be long: the lookup is an equi-join, and no URL is compared with
every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# After the first "://": the host up to "/", "?" or "#", then the path up to "?" or "#".
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"

HASH_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for NULL or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for NULL or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _path_folders(path: Column) -> Column:
    """The empty prefix and every prefix that ends in a slash."""
    parts = F.split(path, "/")
    folders = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.when(F.size(parts) > 1, F.concat(F.array(F.lit("")), folders)).otherwise(F.array(F.lit("")))


def _digest(host: Column, folder: Column) -> Column:
    # A host holds no slash, so the first one always separates the two.
    return F.sha2(F.concat(host, F.lit("/"), folder), 256)


def _rule_expressions(rules: DataFrame) -> DataFrame:
    """Rules keyed by the digest of their host and their path up to its last slash."""
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 1)
    host = F.translate("host", UPPER, LOWER)
    return rules.select(
        host.alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        _digest(host, folder).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, HASH_PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str, url_column: str, default_verdict: str = "allow") -> DataFrame:
    """Find each page's rule and verdict.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and every subdomain if the URL's path starts with the rule's path. Of
    the rules that fit, the longest (host and path together) wins, then the one
    with the longer host, then ``block`` before ``allow``. Pages without a
    fitting rule, NULL URLs and texts that are no URL get ``default_verdict``.

    Returns one row per input row: the id, host, path, rule (its host and path,
    else NULL) and verdict. Repeated rows and repeated URLs are all returned;
    other columns of ``pages`` play no part.
    """
    keyed = pages.select(F.col(id_column).alias(id_column), F.coalesce(F.col(url_column), F.lit("")).alias("address"))
    # Each distinct URL is judged once, whatever the number of pages that share it.
    addresses = keyed.select("address").distinct().select(
        "address", url_host(F.col("address")).alias("host"), url_path(F.col("address")).alias("path")
    )
    lookups = (
        addresses.filter(F.col("host") != "")
        .select("address", "path", F.explode(_host_suffixes(F.col("host"))).alias("suffix"))
        .select("address", "path", "suffix", F.explode(_path_folders(F.col("path"))).alias("folder"))
        .select("address", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX_DIGITS))
    )
    precedence = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict") == "block", "rule_host", "rule_path", "rule_verdict"
    )
    winners = (
        lookups.join(_rule_expressions(rules), "short")
        .filter((F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path")))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    return keyed.join(winners, "address", "left").select(
        id_column,
        url_host(F.col("address")).alias("host"),
        url_path(F.col("address")).alias("path"),
        F.concat("winner.rule_host", "winner.rule_path").alias("rule"),
        F.coalesce("winner.rule_verdict", F.lit(default_verdict)).alias("verdict"),
    )
