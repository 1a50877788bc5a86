"""Models that predict the next minute's return from normalized moving average slopes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.functions.times import MINUTE
from candlestore.operators.frames import with_columns, summarize
from candlestore.operators.series import (
    BLOCK,
    MINUTE_BARS,
    with_row_index,
    over_clause,
    drop_lookback_rows,
)
from candlestore.research.signals import (
    FOLD_EXPR,
    IS_HOLDOUT,
    TRAIN_FOLDS,
    TRAIN_FOLDS_WINDOW,
    compute_trend_features,
)
from candlestore.schema import BAR_KEY, PERIODS
from candlestore.workspace import materialize

# Features and targets are in basis points; features are clipped to +/- this limit.
INPUT_LIMIT = 5
RIDGE_PENALTY = 1.0
LOGISTIC_PENALTY = 0.01


def build_labeled_examples(
    bars: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Build indexed examples (features `x_N`, next return `y`, `went_up`) from bars whose next bar is a minute later."""
    lag = MINUTE_BARS.lag
    slope_exprs = {
        n: f"1e4 * ({lag(f'ma_{n}')} - {lag(f'ma_{n}', 2)}) / {lag('close')}"
        for n in periods
    }
    feature_exprs = {
        f"x_{n}": f"least(greatest({slope}, -{INPUT_LIMIT}), {INPUT_LIMIT})"
        for n, slope in slope_exprs.items()
    }
    # Build each example on the next bar's row so that no window has to look ahead.
    lagged = with_columns(
        compute_trend_features(bars, periods, lags=2),
        bar_ts=lag("ts"),
        has_slopes=f"{lag('ts', 2)} IS NOT NULL",
        went_up=f"close > {lag('close')}",
        **feature_exprs,
    )
    consecutive_bars = drop_lookback_rows(lagged).where(
        f"has_slopes AND unix_seconds(ts) - unix_seconds(bar_ts) = {MINUTE}"
    )
    examples = consecutive_bars.selectExpr(
        "symbol",
        "bar_ts AS ts",
        BLOCK,
        *feature_exprs,
        "1e4 * log_return AS y",
        "went_up",
    )
    return with_row_index(examples, MINUTE_BARS)


def _compute_moments(
    examples: DataFrame, keys: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    """Sum pairwise products of 1, the features and y per group: sufficient statistics for a linear fit and its error."""
    terms = ["1D", *(f"x_{n}" for n in periods), "y"]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    return summarize(examples, keys, moments=f"array({sums})")


def _fit_and_score(groups: DataFrame, num_features: int, penalty: float) -> DataFrame:
    """Add a `fit` struct with a ridge model fitted on the moments listed in `training` and scored on `moments`."""
    matrix_size = num_features + 2

    def to_symmetric_matrices(upper_triangles: np.ndarray) -> np.ndarray:
        rows, columns = np.triu_indices(matrix_size)
        matrices = np.zeros((len(upper_triangles), matrix_size, matrix_size))
        matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
        return matrices

    def fit_ridge(train_moments: pd.Series, test_moments: pd.Series) -> pd.DataFrame:
        train_gram = to_symmetric_matrices(
            np.stack(
                [np.sum(list(fold_moments), axis=0) for fold_moments in train_moments]
            )
        )
        test_gram = to_symmetric_matrices(np.stack(test_moments))
        penalty_matrix = np.diag([0.0] + [penalty] * num_features)
        weights = np.linalg.solve(
            train_gram[:, :-1, :-1] + penalty_matrix, train_gram[:, :-1, -1:]
        )[:, :, 0]
        residual_coefs = np.column_stack([-weights, np.ones(len(weights))])
        squared_error = np.einsum(
            "gi,gij,gj->g", residual_coefs, test_gram, residual_coefs
        ).clip(min=0)
        return pd.DataFrame(
            {
                "train_rows": train_gram[:, 0, 0].astype(np.int64),
                "test_rows": test_gram[:, 0, 0].astype(np.int64),
                "weights": list(weights),
                "test_rmse": np.sqrt(squared_error / test_gram[:, 0, 0]),
                "baseline_rmse": np.sqrt(test_gram[:, -1, -1] / test_gram[:, 0, 0]),
            }
        )

    result_schema = "train_rows bigint, test_rows bigint, weights array<double>, test_rmse double, baseline_rmse double"
    return groups.withColumn(
        "fit", F.pandas_udf(fit_ridge, result_schema)("training", "moments")
    )


def return_models(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    penalty: float = RIDGE_PENALTY,
    min_examples: int = 20,
) -> DataFrame:
    """Fit a ridge regression per symbol on the first 80% of its examples and evaluate it on the last 20%."""
    examples = build_labeled_examples(bars, periods).where(
        f"series_rows >= {min_examples}"
    )
    split_moments = _compute_moments(
        with_columns(examples, is_holdout=IS_HOLDOUT), ["symbol", "is_holdout"], periods
    )
    train_test_moments = with_columns(
        split_moments,
        training=f"array(lag(moments) {over_clause(['symbol'], ['is_holdout'])})",
    ).where("is_holdout")
    return _fit_and_score(train_test_moments, len(periods), penalty).selectExpr(
        "symbol",
        "fit.train_rows",
        "fit.test_rows AS holdout_rows",
        "fit.weights[0] AS intercept",
        *(f"fit.weights[{index}] AS w_{n}" for index, n in enumerate(periods, start=1)),
        "fit.test_rmse AS holdout_rmse",
        "fit.baseline_rmse",
    )


def walk_forward_models(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    penalty: float = RIDGE_PENALTY,
    min_examples: int = 50,
) -> DataFrame:
    """Run walk-forward validation over ten folds per symbol, fitting a ridge model on the three before each test fold."""
    examples = build_labeled_examples(bars, periods).where(
        f"series_rows >= {min_examples}"
    )
    fold_moments = _compute_moments(
        with_columns(examples, test_block=FOLD_EXPR), ["symbol", "test_block"], periods
    )
    train_test_moments = with_columns(
        fold_moments, training=f"collect_list(moments) {TRAIN_FOLDS_WINDOW}"
    ).where(f"test_block >= {TRAIN_FOLDS}")
    return (
        _fit_and_score(train_test_moments, len(periods), penalty)
        .select("symbol", "test_block", "fit.*")
        .drop("weights")
    )


def direction_model(
    bars: DataFrame,
    model_path: str,
    periods: Sequence[int] = PERIODS,
    penalty: float = LOGISTIC_PENALTY,
) -> DataFrame:
    """Train one logistic regression across all symbols, save it, and predict `p_up` for each holdout example."""
    spark = bars.sparkSession
    inputs_expr = f"array({', '.join(f'x_{n}' for n in periods)}) AS inputs"
    examples = materialize(
        build_labeled_examples(bars, periods).selectExpr(
            *BAR_KEY, inputs_expr, "went_up", f"{IS_HOLDOUT} AS is_holdout"
        )
    )
    train_df = examples.where("NOT is_holdout")
    if not train_df.selectExpr("bool_or(went_up) AND NOT bool_and(went_up)").first()[0]:
        # Training needs both classes; fall back to two balanced dummy rows so that the model predicts 0.5.
        train_df = spark.range(2).selectExpr(
            f"array_repeat(0D, {len(periods)}) AS inputs", "id = 1 AS went_up"
        )

    features = array_to_vector(F.col("inputs")).alias("features")
    estimator = LogisticRegression(regParam=penalty, standardization=False)
    estimator.fit(train_df.select(features, F.expr("double(went_up) AS label"))).save(
        model_path
    )

    predictions = LogisticRegressionModel.load(model_path).transform(
        examples.where("is_holdout").select("*", features)
    )
    return predictions.select(
        *BAR_KEY, "went_up", vector_to_array(F.col("probability"))[1].alias("p_up")
    )
