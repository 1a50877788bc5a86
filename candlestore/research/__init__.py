"""Signals, backtests and models on the stored bars, using time-based splits with no look-ahead bias."""
