"""Rolling sums and means over the last N rows, at roughly O(sqrt(N)) cost per row.

Spark re-aggregates a sliding frame for every row, so only short segments are summed that way. A longer frame is
the sum of its segments, reusing the partial sums computed for earlier rows. Nothing is ever subtracted, so large
values that precede a frame cannot affect the precision of its sum.

These functions expect input prepared by `with_lookback_rows`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from candlestore.functions.numbers import finite_or_null
from candlestore.operators.frames import with_columns
from candlestore.operators.series import SeriesSpec

# One lag over the partial sums costs about as much as adding this many rows to a sliding frame.
_ROWS_PER_LAG = 8


def _split_frame(period: int, width: int) -> list[tuple[int, int]]:
    """Split a frame into `(length, offset)` segments of at most `width` rows, each ending `offset` rows back."""
    return [(min(width, period - offset), offset) for offset in range(0, period, width)]


def _choose_segment_width(periods: Sequence[int]) -> int:
    def estimate_cost(width: int) -> int:
        segments = {
            segment for period in periods for segment in _split_frame(period, width)
        }
        return sum({length for length, _ in segments}) + _ROWS_PER_LAG * sum(
            offset > 0 for _, offset in segments
        )

    return min(range(1, (max(periods) + 1) // 2 + 1), key=estimate_cost)


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    """Build a pairwise summation in SQL, which keeps the expression tree shallow and the rounding error small."""
    mid = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:mid])} + {_pairwise_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def add_rolling_sums(
    df: DataFrame, series: SeriesSpec, periods: Iterable[int], /, **values: str
) -> DataFrame:
    """Add `<name>_sum_<N>` and `<name>_count_<N>` over the last N rows (fewer at the start of a series).

    Null and non-finite values are ignored. The sum is null if the frame has no finite values.
    """
    periods = sorted(set(periods))
    if not periods or periods[0] < 1:
        raise ValueError("periods must be positive numbers of rows")
    width = _choose_segment_width(periods)
    segments = sorted(
        {segment for period in periods for segment in _split_frame(period, width)}
    )
    terms = {}
    for name, sql in values.items():
        terms[f"_{name}_sum"] = f"coalesce({finite_or_null(sql)}, 0D)"
        terms[f"_{name}_count"] = f"double({finite_or_null(sql)} IS NOT NULL)"
    frames = {
        length: series.in_block(f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW")
        for length, _ in segments
    }
    segment_sums = {
        f"{term}_{length}_0": f"sum({term}) {frame}"
        for term in terms
        for length, frame in frames.items()
    }
    lagged_sums = {
        f"{term}_{n}_{offset}": series.lag(f"{term}_{n}_0", offset)
        for term in terms
        for n, offset in segments
        if offset
    }

    def frame_sum_sql(term: str, period: int) -> str:
        return _pairwise_sum_sql(
            [
                f"coalesce({term}_{length}_{offset}, 0D)"
                for length, offset in _split_frame(period, width)
            ]
        )

    output_exprs = []
    for n in periods:
        for name in values:
            total = frame_sum_sql(f"_{name}_sum", n)
            count = frame_sum_sql(f"_{name}_count", n)
            output_exprs += [
                f"if({count} > 0, {total}, NULL) AS {name}_sum_{n}",
                f"{count} AS {name}_count_{n}",
            ]
    partial_sums = with_columns(
        with_columns(with_columns(df, **terms), **segment_sums), **lagged_sums
    )
    return partial_sums.selectExpr(*(f"`{name}`" for name in df.columns), *output_exprs)


def add_rolling_means(
    df: DataFrame, series: SeriesSpec, periods: Iterable[int], /, **values: str
) -> DataFrame:
    """Add `<name>_<N>`, the mean of each value over the last N rows, ignoring nulls."""
    periods = list(dict.fromkeys(periods))
    mean_exprs = [
        f"try_divide({name}_sum_{n}, {name}_count_{n}) AS {name}_{n}"
        for name in values
        for n in periods
    ]
    return add_rolling_sums(df, series, periods, **values).selectExpr(
        *(f"`{name}`" for name in df.columns), *mean_exprs
    )
