"""Apply URL allowlists and blocklists with a sort-merge range join.

The URL ``www.example.org/es/1`` has the join key ``org.example.www.?/es/1``. With the host labels
reversed, all keys matching a rule share a prefix and form one interval in sort order:
``org.example.`` for a whole domain, and ``org.example.?/es/`` for a path. To match path rules on
its parent domains, a URL gets an extra key for each domain depth that has such rules.

Rules and keys are range-partitioned evenly and sorted together. A sweep over each partition keeps
a stack of the rules whose intervals are open. Neither side is broadcast or held in memory, so the
rule list can be as large as the crawl, and either side can be arbitrarily skewed by host.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.operators.joins import join_lookup, get_shuffle_partitions
from panelscore.sources.scratch import materialize_to_parquet

_SAMPLED_KEYS_PER_RANGE = 20
_MATCH_SCHEMA = (
    "host string, path string, rule_host string, rule_path string, verdict string"
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence; ties
    go to the longer host, then to ``block``. Unmatched rows get a null ``rule`` and the ``default``
    verdict.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path matches every
    path, and rules without a host or verdict are ignored. All page rows and columns are preserved,
    including duplicate rows, except that existing columns with the four output names are replaced.
    """
    rules = materialize_to_parquet(
        rules.select(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .filter(
            "host != '' and verdict is not null and concat(host, path) not rlike '[?#]'"
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    keys = materialize_to_parquet(
        _build_lookup_keys(parsed.select("host", "path").distinct(), rules)
    )

    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    best_matches = (
        _range_join(keys, rules)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return join_lookup(
        parsed, materialize_to_parquet(best_matches), ["host", "path"], "left"
    ).select(
        "page.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _covers_domain() -> Column:
    return F.col("path").isin("", "/")


def _build_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build join keys for each URL's host and for parent domains that may have path rules."""
    labels = _reversed_labels()
    rule_depths = (
        rules.filter(~_covers_domain()).select(F.collect_set(F.size(labels))).first()[0]
    )
    parent_depths = F.filter(
        F.lit(rule_depths).cast("array<int>"), lambda depth: depth < F.size(labels)
    )
    domain = F.array_join(F.slice(labels, 1, F.col("depth")), ".")
    # Append the host to avoid a hot key when many subdomains share a path.
    key = F.concat(domain, F.lit(".?"), "path", F.lit("#"), "host")
    with_depths = urls.withColumn(
        "depth", F.explode(F.array_append(parent_depths, F.size(labels)))
    )
    return with_depths.select(key.alias("key"), "host", "path")


def _range_join(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each key's URL to the best rule whose interval contains it, dropping unmatched keys."""
    sample = keys.select("key").orderBy(F.xxhash64("key"))
    sample = sorted(
        row.key
        for row in sample.take(get_shuffle_partitions(keys) * _SAMPLED_KEYS_PER_RANGE)
    )
    bounds = sample[_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE]

    @F.pandas_udf("array<int>")
    def get_partition_ids(prefixes: pd.Series) -> pd.Series:
        def find_overlapping_ranges(prefix: str) -> list[int]:
            last = bisect_right(bounds, prefix, key=lambda bound: bound[: len(prefix)])
            return list(range(bisect_right(bounds, prefix), last + 1))

        return prefixes.map(find_overlapping_ranges)

    path_part = F.when(_covers_domain(), "").otherwise(F.concat(F.lit("?"), "path"))
    prefix = F.concat(F.array_join(_reversed_labels(), "."), F.lit("."), path_part)
    keys = keys.withColumn("key_range", _range_index(F.col("key"), bounds))
    return (
        rules.select(prefix.alias("key"), "host", "path", "verdict")
        .withColumn("key_range", F.explode(get_partition_ids("key")))
        .unionByName(keys, allowMissingColumns=True)
        .repartitionById(len(bounds) + 1, "key_range")
        .sortWithinPartitions("key")
        .drop("key_range")
        .mapInPandas(_sweep_intervals, _MATCH_SCHEMA)
    )


def _range_index(key: Column, bounds: list[str]) -> Column:
    """Count the sorted bounds less than or equal to the key, using binary search."""
    bounds_array = F.lit(bounds).cast("array<string>")
    steps = F.lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        return F.when(
            F.try_element_at(bounds_array, candidate) <= key, candidate
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _sweep_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scan sorted rules and keys for each key's longest match. Only rule rows have a verdict."""
    stack: list[tuple[str, str, str, str]] = []
    for batch in batches:
        matches = []
        for key, host, path, verdict in batch.itertuples(index=False, name=None):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if isinstance(verdict, str):
                stack.append((key, host, path, verdict))
            elif candidates := [rule[1:] for rule in stack if path.startswith(rule[2])]:
                best = max(
                    candidates,
                    key=lambda rule: (len(rule[0]) + len(rule[1]), len(rule[0])),
                )
                matches.append((host, path, *best))
        if matches:
            yield pd.DataFrame(matches)
