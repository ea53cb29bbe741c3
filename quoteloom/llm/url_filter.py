"""Point-in-time URL filtering: match each captured URL against the blocklists as of its fetch time.

A blocklist is a table of dated entries: `list_name`, `pattern`, `dated_at`, `action` and optionally `expires_at`. A
pattern is a host, which also matches its subdomains, and an optional path, which also matches its subpaths. The action
is `block`, `allow` or `remove`, and applies until the list's next entry for that pattern, or until it expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lead,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    unix_micros,
)

from quoteloom.llm.frames import pack_rows, unpack_rows
from quoteloom.llm.prefix_sums import with_prefix_sum
from quoteloom.llm.tasks import prepare_tasks
from quoteloom.sources.scratch import prepare_lookup_table, materialize

# In ascending precedence, to break ties when a list has several entries for the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and userinfo, the host, an optional port, and the path.
_URL_REGEX = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^/?#:\\\s]*)(?::[0-9]*)?([^?#\s]*)"
_BEGINNING, _END = -(1 << 63), (1 << 63) - 1
_ENTRY_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the half-open interval [`valid_from`, `valid_to`) of each `action`, per list and `pattern`.

    Null bounds are unbounded, so an undated entry applies from the start. Patterns are normalized by stripping the
    scheme, port, query, leading `*.` and trailing slash, and lowercasing the host. Entries without a host or a known
    action are ignored, a null list name becomes the empty string, and entries are deduplicated. All distinct dates
    for a given list and pattern are processed in a single task.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    labels, segments = _split_host_and_path(col("pattern"))
    valid_entries = entries.where(
        col("action").isin(*ACTIONS) & (size(labels) > 0)
    ).select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_pattern(labels, segments).alias("pattern"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")),
            expires_at.isNull(),
            expires_at.cast("timestamp").alias("expires_at"),
            "action",
        ).alias("ruling"),
    )
    deduplicated = valid_entries.groupBy(*_ENTRY_KEYS, "valid_from").agg(
        F.max("ruling").alias("ruling")
    )
    superseded_at = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEYS).orderBy(asc_nulls_first("valid_from"))
    )
    valid_to = least(superseded_at, "ruling.expires_at").alias("valid_to")
    is_empty = coalesce(col("valid_to") <= col("valid_from"), lit(False))
    intervals = deduplicated.select(
        *_ENTRY_KEYS, "ruling.action", "valid_from", valid_to
    )
    return intervals.where((col("action") != "remove") & ~is_empty)


def flag_blocked_urls(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add a `blocked` flag to each capture, plus the `list_name`, `pattern` and `valid_from` of the entry applied.

    Among matching entries active at fetch time, precedence goes to the longest path, then the longest host, then
    `block` over `allow`, then the list name that sorts last. A capture with no match is not blocked.

    A URL that is null or has no host matches nothing. A capture with a null timestamp is matched against entries
    with no end date. Duplicate rows get the same result, and existing columns with the output names are replaced.
    Empty `captures` produces empty output, and empty `entries` blocks nothing.
    """
    prepare_tasks(captures.sparkSession)
    intervals = materialize(
        build_validity_intervals(entries).withColumn(
            "interval_no", monotonically_increasing_id() + 1
        )
    )
    packed = pack_rows(
        captures,
        url=url_column,
        moment=_to_epoch_micros(col(time_column).cast("timestamp"), _END - 1),
    )
    patterns = prepare_lookup_table(intervals.select(*_ENTRY_KEYS).distinct())
    probes = _explode_candidate_patterns(packed.select("url", "moment"), patterns).join(
        patterns, "pattern"
    )

    depths = _pattern_depths()
    is_blocked = (col("action") == "block").alias("blocked")
    precedence = struct(
        depths["segments"], depths["labels"], is_blocked, *_ENTRY_KEYS, "valid_from"
    )
    active_matches = _join_as_of(materialize(probes.distinct()), intervals)
    best_matches = prepare_lookup_table(
        active_matches.groupBy("url", "moment").agg(F.max(precedence).alias("verdict"))
    )
    return unpack_rows(
        packed.join(best_matches, ["url", "moment"], "left"),
        blocked=coalesce("verdict.blocked", lit(False)),
        **{name: f"verdict.{name}" for name in (*_ENTRY_KEYS, "valid_from")},
    )


def _explode_candidate_patterns(captures: DataFrame, patterns: DataFrame) -> DataFrame:
    """Explode each capture into every `pattern` that could match it, up to the maximum depths in `patterns`."""
    max_depths = (
        coalesce(F.max(depth), lit(1)) for depth in _pattern_depths().values()
    )
    max_labels, max_segments = patterns.agg(*max_depths).first()
    labels, segments = _split_host_and_path(col("url"))
    parsed = captures.withColumns({"labels": labels, "segments": segments})
    labels = col("labels")
    segments = col("segments")
    hosts = parsed.withColumn(
        "kept", explode(sequence(lit(0), least(size(labels), lit(max_labels))))
    )
    hosts = hosts.where(col("kept") > 0)
    paths = hosts.withColumn(
        "deep", explode(sequence(lit(0), least(size(segments), lit(max_segments))))
    )
    pattern = _build_pattern(
        F.slice(labels, -col("kept"), col("kept")), F.slice(segments, 1, col("deep"))
    )
    return paths.select(*captures.columns, pattern.alias("pattern"))


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the interval for its list and pattern that contains its `moment`.

    An equi-join on those keys alone would compare every probe with every interval of the same key. Instead, a sweep
    line sorts both onto one timeline, where an interval adds its id at its start and subtracts it at its end.
    Intervals of a key do not overlap, so the running sum at a probe is the id of the active interval. The timeline
    is range-partitioned, so even a heavily skewed host is split across tasks.
    """

    def make_event(time_column: str, default: int, delta: Column) -> Column:
        return struct(
            _to_epoch_micros(col(time_column), default).alias("moment"),
            delta.alias("change"),
        )

    interval_id = col("interval_no")
    events = inline(
        array(
            make_event("valid_from", _BEGINNING, interval_id),
            make_event("valid_to", _END, -interval_id),
        )
    )
    timeline = probes.withColumn("change", lit(0)).unionByName(
        intervals.select(*_ENTRY_KEYS, events), True
    )
    summed = with_prefix_sum(
        timeline,
        [*_ENTRY_KEYS, "moment", asc_nulls_first("url")],
        "change",
        "interval_no",
    )
    matched = summed.where((col("change") == 0) & (interval_id > 0))
    return matched.select("url", "moment", "interval_no").join(intervals, "interval_no")


def _split_host_and_path(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments. Both arrays are empty for a null URL."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_REGEX, group) for group in (1, 2)
    )
    labels = array_remove(array_remove(split(lower(host), r"\."), ""), "*")
    return labels, array_remove(split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _pattern_depths() -> dict[str, Column]:
    """Return expressions that count the host labels and path segments in `pattern`."""
    host = substring_index("pattern", "/", 1)
    return {
        "labels": size(split(host, r"\.")),
        "segments": size(split("pattern", "/")) - 1,
    }


def _to_epoch_micros(timestamp: Column, default: int) -> Column:
    return coalesce(unix_micros(timestamp), lit(default))
