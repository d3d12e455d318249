"""Allow or block pages using host and path rules, without joining pages to rules.

Each rule is a key such as `example.com/de/`. Each URL generates a few candidate keys, and a Bloom
filter cascade built over all candidate keys in the corpus determines exactly which of them are rules.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.llm.bloom_cascade import MAX_BITS, build_cascade

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, and the matched `rule` and `verdict`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence, then the longer host, then block over allow.
    Unmatched URLs get a null `rule` and the default verdict given by `unlisted`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    A URL that is null or lacks `://` has an empty host and path. Rows are classified independently,
    regardless of id. A null rule path matches every path. Duplicate rules and rules without a host
    or a valid verdict are ignored. `pages` is evaluated more than once, so it must be deterministic.
    """
    rules = _filter_valid_rules(rules)
    depths, lengths = rules.select(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lowercase_host(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidates = _candidate_rules(F.col("host"), F.col("path"), depths, lengths)
    cascade = build_cascade(
        listed=rules.select(F.concat("verdict", "host", "path").alias("key")),
        universe=parsed_urls.select(
            F.explode(F.transform(candidates, _rule_key)).alias("key")
        ),
        max_bits=max_bits,
    )
    best_match = F.array_max(
        F.filter(candidates, lambda rule: cascade.contains(_rule_key(rule)))
    )
    verdict = F.coalesce("winner.verdict", F.lit(unlisted)).alias("verdict")
    return parsed_urls.withColumn("winner", best_match).select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `classify_urls` from a short list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(F.inline(rows.cast(f"array<struct<{RULE_SCHEMA}>>")))


def _lowercase_host(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the normalized rules that can match a URL. The first slash in a key, if any, starts the path."""
    host = _lowercase_host("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    return rules.filter(is_valid).select(
        "verdict", host.alias("host"), path.alias("path")
    )


def _rule_key(rule: Column) -> Column:
    return F.concat(rule["verdict"], rule["rule"])


def _candidate_rules(
    host: Column, path: Column, depths: Sequence[int], lengths: Sequence[int]
) -> Column:
    """Generate a URL's candidate rules for each host label count and path length in the rule set.

    The fields of each candidate struct are ordered by precedence.
    """

    def build_verdict_pair(domain: Column, prefix: Column) -> Column:
        rule = F.concat(domain, prefix)
        precedence = F.length(rule).alias("length"), F.length(domain).alias(
            "host_length"
        )
        verdicts = (F.lit(verdict).alias("verdict") for verdict in (ALLOW, BLOCK))
        return F.array(
            *(
                F.struct(*precedence, verdict, rule.alias("rule"))
                for verdict in verdicts
            )
        )

    domains = F.array(*(F.substring_index(host, ".", -depth) for depth in depths)).cast(
        "array<string>"
    )
    prefixes = F.array(*(F.substring(path, 1, length) for length in lengths)).cast(
        "array<string>"
    )

    def build_domain_candidates(domain: Column) -> Column:
        return F.flatten(
            F.transform(
                F.array_distinct(prefixes),
                lambda prefix: build_verdict_pair(domain, prefix),
            )
        )

    return F.flatten(F.transform(F.array_distinct(domains), build_domain_candidates))
