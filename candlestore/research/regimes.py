"""Market regime detection using k-means clustering on hourly trend and volatility.

MLlib's k-means does not accept initial centroids. This implementation initializes them from the
volatility quantiles, so it is deterministic and never fits worse than those fixed thresholds. Each
iteration is a single aggregation that returns one row per regime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from candlestore.functions.times import HOUR, MINUTE, floor_time
from candlestore.operators.frames import with_columns, summarize
from candlestore.operators.series import (
    MINUTE_BARS,
    assign_blocks_by_size,
    with_row_index,
    drop_lookback_rows,
    with_lookback_rows,
)
from candlestore.research.signals import select_tradable_bars

MIN_RETURNS_PER_HOUR = 10
# Stop iterating once at most this fraction of the hourly points would change cluster.
CONVERGENCE_THRESHOLD = 0.01

Centroid = tuple[float, float]


def compute_hourly_conditions(bars: DataFrame) -> DataFrame:
    """Compute `trend` (mean return) and `volatility` (mean absolute return) per symbol and hour.

    Hours with too few one-minute returns are dropped.
    """
    lag = MINUTE_BARS.lag
    is_consecutive = f"unix_seconds(ts) - unix_seconds({lag('ts')}) = {MINUTE}"
    bars_with_lookback = with_lookback_rows(select_tradable_bars(bars), MINUTE_BARS, 1)
    returns = drop_lookback_rows(
        with_columns(
            bars_with_lookback,
            log_return=f"if({is_consecutive}, ln(close / {lag('close')}), NULL)",
        )
    )
    hourly_stats = summarize(
        with_columns(returns, hour_start=floor_time("ts", HOUR)),
        ["symbol", "hour_start"],
        trend="avg(log_return)",
        volatility="avg(abs(log_return))",
        returns="count(log_return)",
    )
    return hourly_stats.filter(f"returns >= {MIN_RETURNS_PER_HOUR}").drop("returns")


def _standardize(hourly_stats: DataFrame) -> DataFrame:
    """Add `x` and `y`: trend and volatility scaled to mean 0 and standard deviation 1."""
    column_by_axis = {"x": "trend", "y": "volatility"}
    scaling_stats = hourly_stats.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}))"
            for name in column_by_axis.values()
        )
    ).first()
    return with_columns(
        hourly_stats,
        **{
            axis: f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for (axis, name), (mean, stddev) in zip(
                column_by_axis.items(), scaling_stats
            )
        },
    )


def _squared_distance_exprs(centroids: Sequence[Centroid]) -> list[str]:
    return [
        f"((x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D))"
        for x, y in centroids
    ]


def _nearest_centroid_expr(centroids: Sequence[Centroid]) -> str:
    distances = f"array({', '.join(_squared_distance_exprs(centroids))})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _compute_cluster_stats(
    points: DataFrame,
    centroids: Sequence[Centroid],
    previous_centroids: Sequence[Centroid],
) -> dict[int, Row]:
    """Compute each cluster's mean, size, farthest point and number of points reassigned from other clusters."""
    assignments = with_columns(
        points,
        cluster=_nearest_centroid_expr(centroids),
        distance=f"array_min(array({', '.join(_squared_distance_exprs(centroids))}))",
    )
    cluster_stats = summarize(
        assignments,
        ["cluster"],
        x="avg(x)",
        y="avg(y)",
        size="count(*)",
        moved=f"count_if(cluster != {_nearest_centroid_expr(previous_centroids)})",
        radius="max(distance)",
        far_x="max_by(x, distance)",
        far_y="max_by(y, distance)",
    )
    return {row.cluster: row for row in cluster_stats.collect()}


def _fit_kmeans(
    points: DataFrame, centroids: list[Centroid]
) -> tuple[list[Centroid], dict[int, Row]]:
    """Run Lloyd's algorithm. Each iteration lowers the squared error, which guarantees termination.

    An empty cluster is reinitialized at the point farthest from its assigned centroid.
    """
    clusters = _compute_cluster_stats(points, centroids, centroids)
    while True:
        new_centroids = [
            (clusters[k].x, clusters[k].y) if k in clusters else centroid
            for k, centroid in enumerate(centroids)
        ]
        widest_cluster = max(clusters.values(), key=lambda cluster: cluster.radius)
        empty_clusters = [
            k
            for k in range(len(centroids))
            if k not in clusters and widest_cluster.radius > 1e-24
        ]
        if empty_clusters:
            new_centroids[empty_clusters[0]] = (
                widest_cluster.far_x,
                widest_cluster.far_y,
            )
        new_clusters = _compute_cluster_stats(points, new_centroids, centroids)
        num_reassigned, num_points = (
            sum(cluster[name] for cluster in new_clusters.values())
            for name in ("moved", "size")
        )
        if not empty_clusters and num_reassigned <= CONVERGENCE_THRESHOLD * num_points:
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters


def detect_market_regimes(bars: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Label the hourly conditions with a `regime`, numbered from 0 in ascending order of mean volatility."""
    conditions = compute_hourly_conditions(bars)
    hourly_stats, volatility_series = assign_blocks_by_size(
        conditions, [], ["volatility", "symbol", "hour_start"]
    )
    points = _standardize(hourly_stats)
    quantiles = with_columns(
        with_row_index(points, volatility_series),
        cluster=f"{num_regimes} * row_index div series_rows",
    )
    initial_centroids = [
        (row.x, row.y)
        for row in sorted(
            summarize(quantiles, ["cluster"], x="avg(x)", y="avg(y)").collect()
        )
    ]
    if not initial_centroids:
        return hourly_stats.selectExpr(*conditions.columns, "0 AS regime")

    centroids, clusters = _fit_kmeans(points, initial_centroids)
    ids_by_volatility = ", ".join(
        str(k) for k in sorted(clusters, key=lambda k: (clusters[k].y, k))
    )
    regime_expr = f"int(array_position(array({ids_by_volatility}), {_nearest_centroid_expr(centroids)}) - 1) AS regime"
    return points.selectExpr(*conditions.columns, regime_expr)
