"""Upserts as DataFrame transformations. Both sides must be unique on the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlestore.schema import BAR_KEY


def get_unmatched_stored_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the stored rows whose key has no match in `incoming`."""
    return stored.join(incoming.select(*key), list(key), "left_anti").select(
        *stored.columns
    )


def upsert_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Upsert entire rows. Columns missing from `incoming` become null in the upserted rows."""
    return get_unmatched_stored_rows(stored, incoming, key).unionByName(
        incoming, allowMissingColumns=True
    )


def upsert_columns(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Update only the columns present in `incoming` and insert new keys. Incoming nulls overwrite stored values."""
    update_columns = [name for name in incoming.columns if name not in key]
    updates = incoming.selectExpr(
        *key,
        *(f"`{name}` AS `_new_{name}`" for name in update_columns),
        "true AS _matched",
    )
    select_exprs = {name: f"`{name}`" for name in stored.columns}
    select_exprs |= {
        name: f"if(_matched, `_new_{name}`, {select_exprs.get(name, 'NULL')}) AS `{name}`"
        for name in update_columns
    }
    return stored.join(updates, list(key), "full_outer").selectExpr(
        *select_exprs.values()
    )
