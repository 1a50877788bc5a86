"""Exponential moving averages (EMAs), where each value depends on the entire preceding history.

The recurrence is linear, so a block maps its initial EMA to `decay * initial + gain`.
Folding these two coefficients over the preceding blocks gives each block its exact initial EMA.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlestore.operators.frames import with_columns, summarize
from candlestore.operators.series import (
    BEFORE_CURRENT,
    MINUTE_BARS,
    UP_TO_CURRENT,
    with_block_id,
    over_clause,
)
from candlestore.schema import ARROW_TIME, BAR_KEY, PERIODS


def exponential_averages(
    bars: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Compute `ema_N` with alpha 2 / (N + 1) for bars with a non-null close, seeded with the series' first close."""
    series = MINUTE_BARS
    alphas = {n: 2 / (n + 1) for n in periods}
    closes = with_block_id(
        bars.where("close IS NOT NULL").select(*BAR_KEY, "close"), series
    )

    closes_with_age = with_columns(
        closes, age=f"row_number() {over_clause(series.block_key, ['ts DESC'])} - 1"
    )
    coefficient_exprs = {
        f"step_{n}": f"struct(pow({1 - alpha}D, count(*)) AS decay, sum({alpha}D * pow({1 - alpha}D, age) * close) AS gain)"
        for n, alpha in alphas.items()
    }
    blocks = summarize(
        closes_with_age,
        series.block_key,
        first_close="min_by(close, ts)",
        **coefficient_exprs,
    )
    history = with_columns(
        blocks,
        seed=f"first(first_close) {series.across_blocks(UP_TO_CURRENT)}",
        **{
            name: f"collect_list({name}) {series.across_blocks(BEFORE_CURRENT)}"
            for name in coefficient_exprs
        },
    )
    initial_emas = history.selectExpr(
        *series.block_key,
        *(
            f"aggregate(step_{n}, seed, (ema, step) -> step.decay * ema + step.gain) AS entering_{n}"
            for n in periods
        ),
    )

    def compute_block_emas(block: pa.Table) -> pa.Table:
        block = block.sort_by("ts")
        result = pa.table(
            {
                "symbol": block["symbol"],
                "ts": block["ts"].cast(ARROW_TIME),
                "close": block["close"],
            }
        )
        for n, alpha in alphas.items():
            values = pd.Series(
                np.append(block[f"entering_{n}"][0].as_py(), block["close"].to_numpy())
            )
            result = result.append_column(
                f"ema_{n}",
                [values.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]],
            )
        return result

    schema = ", ".join(
        [
            "symbol string, ts timestamp, close double",
            *(f"ema_{n} double" for n in periods),
        ]
    )
    return (
        closes.join(initial_emas, series.block_key)
        .groupBy(*series.block_key)
        .applyInArrow(compute_block_emas, schema)
    )
