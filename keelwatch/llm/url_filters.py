"""Classify URL captures against the blocklists and allowlists in effect at fetch time, using only SQL functions.

Each list is a changelog of entries (list_name, pattern, action, listed_at, expires_at), where the action is ``block``,
``allow`` or ``remove``. An entry is valid from ``listed_at`` until it expires or is superseded by a later entry for the
same list and pattern (end exclusive). A pattern is a host, which also matches its subdomains, with an optional path,
which also matches its subpaths. Among the matching entries valid at a capture's ``fetched_at``, the longest host takes
precedence, then the longest path, then ``block`` over ``allow``.

Hosts are lowercased and stripped of any trailing dot. Scheme, user, port, query, fragment and empty path segments
are ignored. Paths are compared verbatim.

The as-of join unions captures and intervals, then range-partitions and sorts them by pattern and time. A skewed host or
a pattern with a long history is spread across many tasks, and a capture is matched only to the preceding interval.

Edge cases: a capture with no host or timestamp matches nothing and is kept, with the reason in its verdict. Entries
with no host, timestamp or known action are ignored, and a null list name counts as its own list. For simultaneous
entries with the same pattern, the precedence is block, allow, remove, with ties going to the later expiry. Duplicate
captures get the same verdict. Empty lists block nothing, empty input gives empty output, and extra columns pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.tables import passthrough_columns, restore_columns
from keelwatch.operators.ordering import (
    RANGE_PARTITION_ID,
    CumulativeAggregator,
    running,
    range_partition,
)
from keelwatch.operators.staging import join_group_summary, stage, union_all

# Ordered from lowest to highest precedence.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+"  # scheme
    r"(?:[^/\\?#]*@)?+"  # user
    r"(\[[^\]/]*+\]|[^/\\?#:\s]*+)(?::\d*+)?"  # host and port
    r"((?:[/\\](?:[^?#]*[^?#\s])?)?+)\s*+(?:[?#]|$)"  # path
)
_RULE_KEY = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return validity intervals: pattern (normalised), list_name, action, valid_from, valid_to (exclusive or null)."""
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    top_priority_entry = F.max(
        F.struct(precedence, F.isnull("expires_at"), "expires_at", "action")
    )
    host = _host_labels(F.col("pattern"))
    path = _path_segments(F.col("pattern"))
    deduplicated = (
        entries.withColumn(
            "pattern", F.when(F.size(host) > 0, _build_pattern(host, path))
        )
        .where((precedence > 0) & F.isnotnull("listed_at") & F.isnotnull("pattern"))
        .groupBy(*_RULE_KEY, F.col("listed_at").alias("valid_from"))
        .agg(top_priority_entry.alias("entry"))
    )
    # Negate time relative to an arbitrary origin, so a running max in descending time order finds the next entry.
    negated_time = F.timestamp_diff(
        "MICROSECOND",
        "valid_from",
        F.lit("2000-01-01").cast(dict(deduplicated.dtypes)["valid_from"]),
    )
    next_entry_agg = CumulativeAggregator(
        _RULE_KEY,
        [F.desc("valid_from")],
        peaks={"next": F.struct(negated_time, "valid_from")},
        exclusive=True,
        reverse=True,
    )
    intervals = running(
        range_partition(deduplicated, *_RULE_KEY, "valid_from"), next_entry_agg
    ).select(
        *_RULE_KEY,
        "entry.action",
        "valid_from",
        F.least("next.valid_from", "entry.expires_at").alias("valid_to")
    )
    return intervals.where(
        (F.col("action") != "remove")
        & _is_before(F.col("valid_from"), F.col("valid_to"))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``verdict``, ``rule`` and ``kept`` to ``captures`` (url, fetched_at).

    The verdict is blocked, allowed, unlisted, no_host or undated; ``kept`` is false only for blocked captures. ``rule``
    is the highest-precedence matching row from :func:`build_validity_intervals`, or null if none matches.
    """
    intervals = stage(build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(
        *(F.max(depth) for depth in _pattern_depths(F.col("pattern")))
    ).first()
    # Truncate URLs to the maximum pattern depth: captures with the same truncated URL and fetch time share a verdict.
    host = _last(_host_labels(F.col("url")), max_labels or 1)
    path = F.slice(_path_segments(F.col("url")), 1, max_segments or 0)
    target = F.struct(
        host.alias("host"), path.alias("path"), F.col("fetched_at").alias("time")
    ).alias("target")
    targets = captures.where(F.isnotnull("fetched_at")).select(target).distinct()
    rules = stage(_match_rules_as_of(targets, intervals))
    classified = captures.select(*passthrough_columns(captures), target).join(
        rules, "target", "left"
    )

    verdict = (
        F.when(F.size("target.host") == 0, "no_host")
        .when(F.isnull("target.time"), "undated")
        .when(F.col("rule.action") == "block", "blocked")
        .when(F.col("rule.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    classified = classified.withColumns(
        {"verdict": verdict, "kept": verdict != "blocked"}
    )
    return restore_columns(classified, captures, "verdict", "rule", "kept")


def _match_rules_as_of(targets: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``target`` to its most specific active ``rule``, dropping unmatched targets."""
    candidates = targets.select(
        "target",
        "target.time",
        F.explode(_candidate_patterns(F.col("target"))).alias("pattern"),
    )
    probes = join_group_summary(
        candidates, intervals.select(*_RULE_KEY).distinct(), ["pattern"]
    )
    interval_start = F.struct(
        "valid_from", F.struct(*intervals.columns).alias("rule")
    ).alias("opening")
    events = union_all(
        [
            probes,
            intervals.select(
                *_RULE_KEY, F.col("valid_from").alias("time"), interval_start
            ),
        ]
    )

    # Interval start rows have a null target, so they sort before captures with the same timestamp.
    sort_keys = ["time", "target"]
    forward_filled = running(
        range_partition(stage(events), *_RULE_KEY, *sort_keys),
        CumulativeAggregator(_RULE_KEY, sort_keys, peaks={"opening": F.col("opening")}),
    )
    matched = (
        forward_filled.drop(RANGE_PARTITION_ID)
        .where(F.isnotnull("target") & F.isnotnull("opening"))
        .select("target", "opening.rule")
    )
    active = matched.where(_is_before(F.col("target.time"), F.col("rule.valid_to")))
    specificity = F.struct(
        *_pattern_depths(F.col("rule.pattern")), F.col("rule.action") == "block", "rule"
    )
    return active.groupBy("target").agg(F.max(specificity)["rule"].alias("rule"))


def _candidate_patterns(target: Column) -> Column:
    """Return a pattern for every combination of host suffix and path prefix."""

    def build_suffix_patterns(_: Column, label_index: Column) -> Column:
        suffix = F.slice(target.host, label_index + 1, F.size(target.host))
        depths = F.sequence(F.lit(0), F.size(target.path))
        return F.transform(
            depths, lambda depth: _build_pattern(suffix, F.slice(target.path, 1, depth))
        )

    return F.flatten(F.transform(target.host, build_suffix_patterns))


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(
            F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)),
            r"\.",
        ),
        "",
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(
            F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2), r"[/\\]"
        ),
        "",
    )


def _build_pattern(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", host), path)


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Count the host labels and path segments in a normalised pattern."""
    return F.regexp_count(
        F.substring_index(pattern, "/", 1), F.lit(r"\.")
    ) + 1, F.regexp_count(pattern, F.lit("/"))


def _last(items: Column, count: int) -> Column:
    return F.reverse(F.slice(F.reverse(items), 1, count))


def _is_before(time: Column, end: Column) -> Column:
    return end.isNull() | (time < end)
