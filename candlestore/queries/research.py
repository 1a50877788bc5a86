"""Signal, backtest and model queries over the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.queries.staging import candle_feed, stored_bars
from candlestore.research import (
    as_known,
    backtest,
    exponential,
    learned_rules,
    models,
    neighbours,
    portfolio,
    regimes,
    signals,
)
from candlestore.workspace import create_scratch_folder


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's history chronologically into train, validation and holdout sets."""
    return signals.chronological_split(stored_bars(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50/200-bar moving average crossovers and the duration of each trend."""
    return signals.detect_crossovers(stored_bars(spark, data_dir))


def trend_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols per day, ranked by normalized trend."""
    return signals.rank_trend_leaders(stored_bars(spark, data_dir))


def feature_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between normalized slopes and forward returns."""
    return signals.slope_return_correlation(stored_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages for the five standard periods."""
    return exponential.exponential_averages(stored_bars(spark, data_dir))


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candle's moving average at first arrival with its final value to detect look-ahead bias."""
    return as_known.averages_as_known(candle_feed(spark, data_dir))


def backtest_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity and drawdown for the 13/50 crossover rule, with transaction costs and a one-bar delay."""
    return backtest.equity_curve(stored_bars(spark, data_dir))


def backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simulated round-trip trades for the 13/50 crossover rule."""
    return backtest.trades(stored_bars(spark, data_dir))


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly results for a portfolio that rotates into the ten symbols with the strongest uptrend."""
    return portfolio.backtest_rotation(stored_bars(spark, data_dir))


def backtest_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every moving average pair over a grid of transaction costs and execution delays."""
    return backtest.rule_sweep(stored_bars(spark, data_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save each symbol's best in-sample rule, then evaluate it on the holdout set."""
    return backtest.holdout_evaluation(
        stored_bars(spark, data_dir), f"{create_scratch_folder(spark, 'rules')}/chosen"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule selection and out-of-sample testing over rolling windows."""
    return backtest.walk_forward(stored_bars(spark, data_dir))


def regime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the 13/50 crossover rule's returns by trend and volatility regime."""
    return backtest.regime_report(stored_bars(spark, data_dir))


def similar_market_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each symbol's latest state among all symbols' historical bars."""
    return neighbours.find_similar_states(stored_bars(spark, data_dir))


def learn_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of next-minute returns per symbol and evaluate it on later, out-of-sample bars."""
    return models.return_models(stored_bars(spark, data_dir))


def learn_walk_forward_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the return model on rolling windows and evaluate each fit on the next window."""
    return models.walk_forward_models(stored_bars(spark, data_dir))


def learn_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single classifier to predict whether the next minute closes higher, and score the holdout bars."""
    return models.direction_model(
        stored_bars(spark, data_dir),
        f"{create_scratch_folder(spark, 'model')}/direction",
    )


def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect four market regimes from the hourly trend and volatility of all symbols."""
    return regimes.detect_market_regimes(stored_bars(spark, data_dir))


def learn_signal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn entry and exit rules from all period features and return holdout results net of costs."""
    return learned_rules.learn_signal_rules(
        stored_bars(spark, data_dir), create_scratch_folder(spark, "rules")
    )
