"""Deduplicate and validate raw feed messages to produce tracks.

A message holds one member's forecast for one storm. It may be delivered more than once, and a correction arrives as a
new message with a higher id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galecast.domain import MAX_SID_LENGTH, MEMBER_ATTRIBUTES, MEMBER_KEY, STORM_KEY
from galecast.functions.columns import derived_columns, aliased_columns
from galecast.functions.geometry import is_valid_position
from galecast.operators.joins import null_safe_join, repartition_by_key
from galecast.operators.quality import explode_rule_violations

_IS_VALID_FIX = (
    f"fix.valid_time IS NOT NULL AND {is_valid_position('fix.lon', 'fix.lat')}"
)
_VALID_FIX_TIMES = f"transform(filter(coalesce(fixes, array()), fix -> {_IS_VALID_FIX}), fix -> fix.valid_time)"
_DISTINCT_TIME_COUNT = f"size(array_distinct({_VALID_FIX_TIMES}))"

# Maps each rule name to a SQL predicate that is true when a message violates it.
VALIDATION_RULES = {
    "sid_null": "sid IS NULL",
    "sid_too_long": f"length(sid) > {MAX_SID_LENGTH}",
    "superseded": "message_id < newest_id",
    "too_few_fixes": f"{_DISTINCT_TIME_COUNT} < 2",
    "bad_fix": f"size({_VALID_FIX_TIMES}) < size(fixes)",
    "repeated_time": f"{_DISTINCT_TIME_COUNT} < size({_VALID_FIX_TIMES})",
}
# Violating any of these rejects the whole message. The other rules only drop the offending fix.
FATAL_RULES = ["sid_null", "sid_too_long", "superseded", "too_few_fixes"]


def _get_latest_per_key(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Spark also applies the limit before the shuffle, so duplicates do not cause skew."""
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY message_id DESC)"
    )
    return (
        feed.withColumns(derived_columns(_place=row_number))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Return one row per `message_id`, dropping duplicate deliveries."""
    return _get_latest_per_key(feed, ["message_id"])


def filter_min_two_fixes(messages: DataFrame) -> DataFrame:
    """Keep messages with valid fixes at two or more distinct times, the minimum needed to form a line."""
    return messages.filter(f"NOT ({VALIDATION_RULES['too_few_fixes']})")


def get_current_tracks(feed: DataFrame) -> DataFrame:
    """Return each member's latest message, provided it has a valid `sid` and at least two valid fixes."""
    valid_sid_messages = feed.filter(f"length(sid) <= {MAX_SID_LENGTH}")
    return filter_min_two_fixes(_get_latest_per_key(valid_sid_messages, MEMBER_KEY))


def flatten_fixes(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per raw fix, with its array index and the message attributes."""
    exploded = messages.selectExpr(
        "message_id", *MEMBER_ATTRIBUTES, "posexplode(fixes) AS (fix_no, fix)"
    )
    return exploded.selectExpr("message_id", "fix_no", *MEMBER_ATTRIBUTES, "fix.*")


def repartition_by_message(df: DataFrame) -> DataFrame:
    """Repartition by `message_id`, with enough partitions for the winds and corridors computed downstream."""
    return repartition_by_key(df, "message_id", growth=1000)


def get_valid_fixes(
    messages: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first listed valid fix per message and time. A valid fix has a non-null time and valid coordinates.

    The result stays partitioned by message, so downstream per-track operations need no further shuffle.
    """
    row_number = (
        "row_number() OVER (PARTITION BY message_id, valid_time ORDER BY fix_no)"
    )
    return (
        repartition_by_message(
            messages.selectExpr("message_id", *passthrough_cols, "fixes")
        )
        .selectExpr(
            "message_id", *passthrough_cols, "posexplode(fixes) AS (fix_no, fix)"
        )
        .filter(_IS_VALID_FIX)
        .selectExpr("message_id", *passthrough_cols, "fix_no", "fix.*")
        .withColumns(derived_columns(place=row_number))
        .filter("place = 1")
        .drop("fix_no", "place")
    )


def _with_latest_message_id(feed: DataFrame) -> DataFrame:
    latest_ids = feed.groupBy(*MEMBER_KEY).agg(
        *aliased_columns(newest_id="max(message_id)")
    )
    return null_safe_join(deduplicate_messages(feed), latest_ids, MEMBER_KEY)


def find_rule_violations(feed: DataFrame) -> DataFrame:
    """Return one row per message and violated rule in `VALIDATION_RULES`."""
    return explode_rule_violations(
        _with_latest_message_id(feed), VALIDATION_RULES
    ).select("message_id", "rule", *STORM_KEY)


def get_rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the full messages excluded by `get_current_tracks`, with the first violated fatal rule as `reason`."""
    reason = (
        "CASE "
        + " ".join(
            f"WHEN {VALIDATION_RULES[rule]} THEN '{rule}'" for rule in FATAL_RULES
        )
        + " END"
    )
    return (
        _with_latest_message_id(feed)
        .withColumns(derived_columns(reason=reason))
        .filter("reason IS NOT NULL")
        .drop("newest_id")
    )


def list_storms(feed: DataFrame) -> DataFrame:
    """List the storms in each run, numbered in `sid` order, with their latest name and message, member and fix counts."""
    messages = (
        feed.filter("sid IS NOT NULL AND size(fixes) > 1")
        .selectExpr("message_id", *MEMBER_ATTRIBUTES, "size(fixes) AS n_fixes")
        .distinct()
    )
    members = messages.groupBy(*MEMBER_ATTRIBUTES).agg(
        *aliased_columns(
            newest_id="max(message_id)", n_messages="count(*)", n_fixes="sum(n_fixes)"
        )
    )
    storms = members.groupBy(*STORM_KEY).agg(
        *aliased_columns(
            storm_name="max_by(storm_name, newest_id)",
            n_messages="sum(n_messages)",
            n_members="count(*)",
            n_fixes="sum(n_fixes)",
        )
    )
    storm_no = "row_number() OVER (PARTITION BY basetime ORDER BY sid) AS storm_no"
    return storms.selectExpr(
        *STORM_KEY, storm_no, "storm_name", "n_messages", "n_members", "n_fixes"
    )
