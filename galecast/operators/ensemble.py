"""Shared helpers for ensemble products: wind filtering, member selection and distinct member counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from galecast.domain import ENSEMBLE_SIZE, GALE_THRESHOLD, WIND_TYPE
from galecast.functions.columns import exceeds, aliased_columns, all_not_null

# Member sets are bitmaps with one bit per ensemble number, split into 64-bit words. Shift amounts are modulo 64.
MEMBER_WORD_INDEX = "shiftright(ensemble_no, 6)"
MEMBER_BITMASK = "shiftleft(1L, ensemble_no)"


def filter_gale_winds(
    series: DataFrame, threshold: float = GALE_THRESHOLD
) -> DataFrame:
    """Return the wind rows with non-null keys and a finite value above the threshold."""
    has_required_keys = all_not_null(
        "cell_id", "track_id", "valid_time", "basetime", "sid"
    )
    return series.filter(
        f"type_id = {WIND_TYPE} AND {exceeds('value', threshold)} AND {has_required_keys}"
    ).drop("type_id")


def is_ensemble_member(size: int = ENSEMBLE_SIZE) -> str:
    """Return a SQL predicate for regular ensemble tracks, excluding the deterministic track and any extra members."""
    return f"(is_ensemble AND ensemble_no <= {int(size)})"


def get_member_winds(
    series: DataFrame, members: DataFrame, size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Return the gale winds of regular ensemble members, with their `ensemble_no`."""
    return filter_gale_winds(series).join(
        members.filter(is_ensemble_member(size)).select("track_id", "ensemble_no"),
        "track_id",
    )


def count_members(
    rows: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, str] | None = None,
    **others: tuple[str, str],
) -> DataFrame:
    """Compute an exact distinct count of `ensemble_no` per key for each condition in `counts`.

    Members are aggregated into bitmaps that are combined map-side, whereas a distinct count would shuffle one row per
    member. `counts` defaults to counting over all rows as `n_members`. Each entry in `others` adds an aggregate column,
    given as a function name (`sum`, `min` or `max`) and the SQL expression to aggregate.
    """
    counts = counts or {"n_members": "true"}
    bitmap_aggs = {
        name: f"bit_or(if({condition}, {MEMBER_BITMASK}, 0L))"
        for name, condition in counts.items()
    }
    partial_aggs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in others.items()
    }
    count_aggs = {name: f"coalesce(sum(bit_count({name})), 0)" for name in counts}
    final_aggs = {name: f"{agg_func}({name})" for name, (agg_func, _) in others.items()}
    bitmap_words = rows.groupBy(*keys, *aliased_columns(_word=MEMBER_WORD_INDEX)).agg(
        *aliased_columns(**bitmap_aggs, **partial_aggs)
    )
    return bitmap_words.groupBy(*keys).agg(*aliased_columns(**count_aggs, **final_aggs))
