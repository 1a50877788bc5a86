"""Spark session creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Runtime settings for the library's own sessions, and for its writes in any other session. None affects results.
TUNING_SETTINGS = {
    # Keep a block's window buffers on the heap. A spillable buffer reacquires memory for each block,
    # and fails the task if a downstream sort in the same stage has used it all in the meantime.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Let Spark select each block's trailing rows before the shuffle, even for windows of many thousands of rows.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
    # On wide rows, whole-stage codegen emits methods too large to JIT-compile, making a table scan 7 times slower.
    "spark.sql.codegen.maxFields": "50",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The shuffle size of narrow bar rows understates the cost of computing features, so use all cores on small inputs too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results never depend on the session time zone; UTC only makes displayed timestamps match the data.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One refresh generates more classes than the default cache holds, so a stream would recompile each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Unless this is set, file splits depend on the number of active executors.
FIXED_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def create_session(
    app_name: str = "candlestore",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings. The library also accepts any other session and leaves it unchanged."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in {
        **TUNING_SETTINGS,
        FIXED_SPLITS_SETTING: str(spark.sparkContext.defaultParallelism),
    }.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@dataclass
class _Override:
    """The original value of an overridden setting and a reference count of the active scopes using it."""

    original: str | None
    users: int = 0


_overrides: dict[tuple[int, str], _Override] = {}
_overrides_lock = threading.Lock()


@contextmanager
def scoped_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply runtime `settings`, plus `defaults` for any keys the caller has not set.

    Streaming queries write from their own threads, so when scopes overlap, only the last to exit restores a setting.
    """
    merged_settings = {**(defaults or {}), **settings}
    with _overrides_lock:
        for name, value in merged_settings.items():
            override = _overrides.setdefault(
                (id(spark), name), _Override(spark.conf.get(name, None))
            )
            override.users += 1
            if name in settings or override.original is None:
                spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name in merged_settings:
                override = _overrides[id(spark), name]
                override.users -= 1
                if override.users == 0:
                    del _overrides[id(spark), name]
                    spark.conf.unset(name)
                    if override.original is not None:
                        spark.conf.set(name, override.original)
