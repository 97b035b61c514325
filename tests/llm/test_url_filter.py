"""Tests for URL rules and blocklists. All URLs here are fictional."""

import random
import re

from pyspark.sql import functions as F

from audiencemill.llm import queries
from audiencemill.llm.bloom import build_bloom_filter, probe_bloom_filter
from audiencemill.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import as_multiset, make_df

CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/19#top",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("ftp://com/de/", "com", "/de/", "com/de/", "block"),
    ("://.com/de/\n://x", ".com", "/de/\n://x", "com/de/", "block"),
    ("http://É.dotcom/de/", "É.dotcom", "/de/", None, "allow"),
    (
        "http://" + "a." * 20_000 + "com/fr/",
        "a." * 20_000 + "com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_urls_df(spark, values):
    return make_df(spark, "url STRING", zip(values))


def reference_url_verdict(url, rules, blocklist):
    """Compute the expected output row with a linear scan of the rules and the blocklist.

    Only supports URLs without userinfo, ports or query parameters.
    """

    def split_host_and_path(raw_url):
        return re.match(r"([^/#]*)([^#]*)", raw_url.partition("://")[2]).groups()

    def normalize_url(raw_url):
        host, path = split_host_and_path(raw_url)
        return host.lower().removeprefix("www.") + path.rstrip("/")

    host = split_host_and_path(url)[0].lower()
    path = split_host_and_path(url)[1]
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    blocklist_verdict = (
        "block"
        if any(normalize_url(url) == normalize_url(entry) for entry in blocklist)
        else "allow"
    )
    *_, verdict, rule = max(matching_rules, default=(blocklist_verdict, None))
    return url, host, path, rule, verdict


def test_random_urls_match_reference_implementation(spark, either_size):
    rng = random.Random(1)

    def random_host(min_labels):
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 3)))

    def random_path(min_segments):
        return "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(min_segments, 3)))

    def random_url():
        prefix = rng.choice(["http://", "https://www.", "ftp://"])
        return (
            prefix
            + rng.choice([str, str.upper])(random_host(1))
            + random_path(0)
            + rng.choice(["", "#top"])
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(2), random_path(1))
        for _ in range(30)
    ]
    urls = [random_url() for _ in range(1500)]
    blocklist = [random_url() for _ in range(100)]
    expected = [reference_url_verdict(url, rules, blocklist) for url in urls]
    assert len({(rule is None, verdict) for *_, rule, verdict in expected}) == 4
    result = apply_url_rules(
        make_urls_df(spark, urls),
        build_rule_table(spark, rules),
        make_urls_df(spark, blocklist),
    )
    assert as_multiset(result) == as_multiset(expected)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [("allow", "a.example", "/"), ("block", "example", "/xy")]
    rules += [("allow", "b.example", "/"), ("block", "B.example", "/")]
    urls_df = make_urls_df(spark, ["http://a.example/xy", "http://b.example/"])
    result = apply_url_rules(urls_df, build_rule_table(spark, rules)).select(
        "rule", "verdict"
    )
    assert as_multiset(result) == as_multiset(
        [("a.example/", "allow"), ("b.example/", "block")]
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.url_verdicts, sample_dir)


def test_longest_match_applies_to_edge_case_and_duplicate_rows(spark, either_size):
    urls_df = make_urls_df(spark, [case[0] for case in CASES * 4])
    urls_df = with_conflicting_columns(urls_df, ["host", "key", "_url", "_choice"])
    result = apply_url_rules(urls_df, build_rule_table(spark, queries.URL_RULES))
    assert result.columns == [*urls_df.columns, "path", "rule", "verdict"]
    assert as_multiset(
        result.select("url", "host", "path", "rule", "verdict")
    ) == as_multiset(CASES * 4)


def test_blocklist_matches_normalized_urls_and_rules_take_precedence(spark):
    blocklist = make_urls_df(
        spark, ["https://www.a.example/x/?b=2&a=1", "http://b.example/x", None, "junk"]
    )
    rules = [
        ("allow", "b.example", None),
        (None, "a.example", "/"),
        ("block", None, "/"),
    ]
    verdicts = {
        "http://user@A.example:80/x?a=1&utm_source=feed&b=2#top": "block",
        "http://a.example/x?a=1": "allow",
        "http://b.example/x": "allow",
        "junk": "allow",
    }
    result = apply_url_rules(
        make_urls_df(spark, verdicts), build_rule_table(spark, rules), blocklist
    )
    assert as_multiset(result.select("url", "verdict")) == as_multiset(verdicts.items())


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, as_if_large
):
    urls_df = spark.range(3000).withColumn(
        "url", F.format_string("http://a.example/%d", "id")
    )
    result = apply_url_rules(
        urls_df,
        build_rule_table(spark, []),
        urls_df.filter("id % 3 = 0"),
        most_blocks=1,
    )
    assert as_multiset(result.filter("verdict = 'block'").select("id")) == as_multiset(
        zip(range(0, 3000, 3))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).select("id", F.col("id").cast("string").alias("key"))
    candidates = probe_bloom_filter(
        keys, build_bloom_filter(keys.filter("id < 16000"), 1000), 1000
    )
    assert candidates.filter("id < 16000").count() == 16_000
    assert candidates.filter("id >= 16000").count() < 0.005 * 84_000


def test_empty_urls_or_rules(spark):
    assert (
        apply_url_rules(
            make_urls_df(spark, []), build_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    result = apply_url_rules(
        make_urls_df(spark, ["http://a.example/"]), build_rule_table(spark, [])
    )
    assert [row.verdict for row in result.collect()] == ["allow"]
