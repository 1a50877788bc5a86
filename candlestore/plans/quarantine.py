"""Quarantine feature table bars whose prices deviate sharply from recent closes."""

from __future__ import annotations

from candlestore.operators.features import add_features
from candlestore.operators.quality import SPIKE_MINUTES, SPIKE_SHARE, flag_spikes
from candlestore.operators.series import MINUTE_BARS
from candlestore.plans.results import WriteResult
from candlestore.schema import BAR_FEATURES, period_features, periods_of
from candlestore.sources.store import FeatureStore
from candlestore.workspace import materialize


def quarantine_spikes(
    store: FeatureStore,
    quarantine: FeatureStore,
    window_minutes: int = SPIKE_MINUTES,
    max_deviation: float = SPIKE_SHARE,
) -> WriteResult:
    """Move price spikes to the quarantine table, recompute all features without them and return the moved rows.

    Both tables gain a `median_close` column, the baseline each row was compared against. The quarantine table is
    written first, so an interruption between the writes loses no rows and rerunning the job completes the move.
    """
    stored = store.read()
    periods = periods_of(stored.columns)
    flagged = materialize(
        flag_spikes(
            stored.drop(*BAR_FEATURES, *period_features(periods)),
            window_minutes,
            max_deviation,
        )
    )
    quarantined = quarantine.upsert_rows(flagged.filter("spike").drop("spike"))
    valid_bars = flagged.filter("NOT spike").drop("spike")
    store.replace(
        add_features(valid_bars, periods, MINUTE_BARS.for_storing()), clustered=True
    )
    return WriteResult.report("quarantined", quarantined)
