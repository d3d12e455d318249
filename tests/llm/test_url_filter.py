"""Tests for URL filtering. All URLs and rules are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from riskengine.llm import jobs, plain_sql
from riskengine.llm.bloom_cascade import build_cascade
from riskengine.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from riskengine.sources.scratch import create_small_df
from tests.llm.corpora import run_sql, with_conflicting_columns
from tests.support.compare import assert_same_rows, values


def collect_verdicts(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id bigint, url string")
    )
    return values(
        classify_urls(pages_df, create_small_df(spark, rules, RULE_SCHEMA), **options)
    )


def test_bloom_cascade_is_exact_on_its_key_universe(spark):
    universe_df = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    cascade = build_cascade(universe_df.filter("id % 11 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    assert 64 * sum(len(level.words) for level in cascade.levels) < 12 * 60_000 / 11
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 11 == 0)
    ).isEmpty()
    assert (
        not spark.range(1)
        .select(cascade.contains(F.lit(None).cast("string")))
        .first()[0]
    )


def test_bloom_cascade_exceeding_max_bits_raises(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="more than 512 bits"):
        build_cascade(keys_df, keys_df, max_bits=512)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://a.example.net/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("https://A.Example.NET/EN/x#top", "a.example.net", "/EN/x", "net/", BLOCK),
        ("https://notexample.net/en/x", "notexample.net", "/en/x", "net/", BLOCK),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?x=/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        (
            "ftp://É.example.com/de/://net/\n",
            "É.example.com",
            "/de/://net/\n",
            "example.com/de/",
            BLOCK,
        ),
        (
            "://example.org/fr/" + "é" * 100_000,
            "example.org",
            "/fr/" + "é" * 100_000,
            "org/fr/",
            ALLOW,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    actual = collect_verdicts(
        spark,
        [(page_id, case[0]) for page_id, case in enumerate(cases)],
        jobs.URL_RULES,
    )
    assert actual == [(page_id, *case[1:]) for page_id, case in enumerate(cases)]


def test_large_rule_set_matches_brute_force(spark):
    rng = Random(5)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "ab", "cd", "efg", "h", "ij"], k=rng.randint(2, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(500)
    ]
    url_parts = [generate_host_and_path() for _ in range(1500)]

    def find_longest_match(host, path):
        matches = (
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        )
        *_, verdict, rule = max(matches, default=(BLOCK, None))
        return rule, verdict

    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    expected = [
        (page_id, *parts, *find_longest_match(*parts))
        for page_id, parts in enumerate(url_parts)
    ]
    assert collect_verdicts(spark, pages, rules, unlisted=BLOCK) == expected


def test_handles_malformed_rules_duplicate_pages_and_empty_tables(spark):
    pages = [(None, "http://a.test"), (1, "http://b.test/"), (1, "http://b.test/")]
    rules = [(BLOCK, None, "/"), (None, "b.test", "/"), (BLOCK, "b.te", "st/")]
    rules += [(BLOCK, "A.test", None)] * 2
    assert [row[3:] for row in collect_verdicts(spark, pages, rules)] == [
        (None, ALLOW)
    ] * 2 + [("a.test", BLOCK)]
    assert {row[3:] for row in collect_verdicts(spark, pages, [])} == {(None, ALLOW)}
    assert collect_verdicts(spark, [], rules) == []


def test_job_matches_sql_without_joins_shuffles_or_python_udfs(
    spark, sample_dir, capsys
):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, run_sql(plain_sql.URL_VERDICTS, sample_dir))
    verdicts_df.explain()
    assert not re.search("Join|Exchange|Python|html", capsys.readouterr().out)
