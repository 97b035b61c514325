"""URL filtering with allow/block rules and blocklists, using only DataFrame operations.

Every rule and blocklist entry becomes a lookup key, and every URL is expanded into its candidate
keys. A size-bounded blocked Bloom filter of the lookup keys discards nearly all candidates on the
map side. An exact hash join then removes the false positives. Even when a list is far too large
to broadcast, only the Bloom filter hits are shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.llm.bloom import (
    MAX_BLOCKS,
    compute_num_blocks,
    build_bloom_filter,
    probe_bloom_filter,
)
from audiencemill.llm.frames import (
    materialize_and_count,
    unique_column_name,
    expand_struct,
)
from audiencemill.operators.columns import column
from audiencemill.operators.skew import is_broadcastable, lookup_join
from audiencemill.sources.workspace import materialize, materialize_measured

_TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|fbclid|gclid)(=|$)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*+([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, default port, leading ``www.``, trailing slashes, fragment and tracking
    parameters are dropped, and the remaining query parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    query = F.regexp_extract(url, r"://[^?#]*+\?([^#]*)", 1)
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    base_url = F.concat(host, F.rtrim(extract_path(url), F.lit("/")))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules table for ``apply_url_rules`` from a few ``(verdict, host, path)`` tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url_column: str = "url",
    most_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    A row of ``rules`` (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest matching rule applies, with ties going to
    the longer host and then to ``block``. If no rule matches, a URL is blocked if its canonical
    form equals that of a ``url`` in ``blocklist``, and is otherwise allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules without a
    host or a known verdict are ignored, and a null rule path is treated as empty. URLs are never
    truncated. Duplicate rows get the same verdict, existing columns with the output names are
    overwritten, and an empty input gives an empty result.
    """
    rule_lookup, metrics = materialize_measured(
        _build_rule_lookup(rules, blocklist),
        "listed_urls",
        keys=F.count("*"),
        labels=F.max("labels"),
        path_lengths=F.collect_set("path_length"),
    )
    url = F.coalesce(column(url_column).cast("string"), F.lit(""))
    url_parts = pages.select(
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    keys = _candidate_rule_keys(metrics["labels"] or 0, sorted(metrics["path_lengths"]))
    if blocklist is not None:
        keys = F.array_append(keys, canonical_url(F.col("url")))
    probes = url_parts.select("url", F.explode(keys).alias("key"))

    num_blocks = compute_num_blocks(metrics["keys"], most_blocks)
    candidates = probe_bloom_filter(
        probes, build_bloom_filter(rule_lookup, num_blocks), num_blocks
    )
    choices = rule_lookup.select("key", "choice")
    matches = lookup_join(
        candidates,
        choices if is_broadcastable(choices) else choices.hint("shuffle_hash"),
        ["key"],
    )

    join_key = unique_column_name(pages, "_url")
    choice_column = unique_column_name(pages, "_choice")
    decisions = matches.groupBy(F.col("url").alias(join_key)).agg(
        F.max("choice").alias(choice_column)
    )
    joined = _join_decisions(
        pages.withColumn(join_key, url), decisions, join_key, most_blocks
    )
    result_struct = F.struct(
        extract_host(F.col(join_key)).alias("host"),
        extract_path(F.col(join_key)).alias("path"),
        F.col(choice_column)["rule"].alias("rule"),
        F.coalesce(F.col(choice_column)["verdict"], F.lit("allow")).alias("verdict"),
    )
    return expand_struct(joined, result_struct).drop(join_key, choice_column)


def _join_decisions(
    pages: DataFrame, decisions: DataFrame, key: str, most_blocks: int
) -> DataFrame:
    """Left join decisions onto pages. If a shuffle is needed, Bloom filter misses bypass it."""
    decisions, num_decisions = materialize_and_count(decisions, "hits")
    if is_broadcastable(decisions):
        return lookup_join(pages, decisions, [key], "left")
    num_blocks = compute_num_blocks(num_decisions, most_blocks)
    bloom = materialize(build_bloom_filter(decisions, num_blocks, key), "hit_filter")
    candidates, unmatched = (
        probe_bloom_filter(pages, bloom, num_blocks, key, how)
        for how in ("semi", "anti")
    )
    return lookup_join(candidates, decisions, [key], "left", like=pages).unionByName(
        unmatched, True
    )


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's lookup key. No host, path or canonical URL contains ``#``, so keys never collide."""
    return F.concat(host, F.lit("#"), path)


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Combine a URL's domain suffixes and path prefixes into keys, bounded by the rules' lengths."""
    host, path = F.col("host"), F.col("path")
    num_labels = F.least(
        F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(max(max_labels, 1))
    )
    domains = F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )
    return F.flatten(
        F.transform(
            domains,
            lambda domain: F.transform(
                prefix_lengths, lambda n: _rule_key(domain, F.left(path, n))
            ),
        )
    )


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return one row per ``key``, with a ``choice`` struct that is greater for higher priority."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    entries = rules.filter(
        (host != "") & F.col("verdict").isin("allow", "block")
    ).select(
        _rule_key(host, path).alias("key"),
        _choice(F.length(rule), F.length(host), F.col("verdict"), rule),
        (F.regexp_count(host, F.lit(r"\.")) + 1).alias("labels"),
        F.length(path).alias("path_length"),
    )
    if blocklist is not None:
        blocked = blocklist.select(
            canonical_url(F.col("url")).alias("key"),
            _choice(F.lit(0), F.lit(0), F.lit("block"), F.lit(None).cast("string")),
        )
        entries = entries.unionByName(
            blocked.dropna(subset="key"), allowMissingColumns=True
        )
    return entries.groupBy("key").agg(
        *[F.max(name).alias(name) for name in entries.columns[1:]]
    )


def _choice(*fields: Column) -> Column:
    names = ("length", "host_length", "verdict", "rule")
    return F.struct(*[field.alias(name) for field, name in zip(fields, names)]).alias(
        "choice"
    )
