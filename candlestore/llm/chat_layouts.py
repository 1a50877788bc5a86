"""Normalize chat records with mixed schemas into canonical turns, using only built-in Spark functions.

A record's nested field paths, such as `messages[].role`, are hashed into a schema fingerprint. The fingerprint selects
a `Layout`, which declares the fields that hold roles and text. Supporting a new source only requires a new `Layout`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from candlestore.llm.steps import (
    named,
    checkpoint_step,
    unique_column_name,
    with_column_once,
)


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn that joins the given fields with blank lines. Omitted if empty and no field is required."""

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        parts = [
            _get_variant_string(record, path)
            for path in (*self.required, *self.optional)
        ]
        text = F.concat_ws("\n\n", *(F.nullif(part, F.lit("")) for part in parts))
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class TurnList:
    """An array with one turn per element. If `part` is set, the text is concatenated from that field of a nested array."""

    path: str
    role: str
    text: str
    part: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    @property
    def required(self) -> tuple[str, ...]:
        text_path = f"{self.path}[].{self.text}"
        return (
            f"{self.path}[].{self.role}",
            text_path,
            *([f"{text_path}[].{self.part}"] if self.part else []),
        )

    def turns(self, record: Column) -> Column:
        return F.transform(
            _get_variant_array(record, self.path),
            lambda message: _build_turn(self._role(message), self._text(message)),
        )

    def _role(self, message: Column) -> Column:
        role = _get_variant_string(message, self.role)
        return F.coalesce(
            *(
                F.when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            ),
            role,
        )

    def _text(self, message: Column) -> Column:
        plain_text = _get_variant_string(message, self.text)
        if not self.part:
            return plain_text
        parts = F.transform(
            _get_variant_array(message, self.text),
            lambda part: _get_variant_string(part, self.part),
        )
        return F.coalesce(F.array_join(parts, ""), plain_text)


@dataclass(frozen=True)
class Layout:
    """A named record schema, defined by an ordered sequence of turn sources."""

    name: str
    sources: tuple[Turn | TurnList, ...]

    def path_sets(self) -> list[set[str]]:
        """Return the required paths combined with every subset of the optional paths."""
        required = {path for source in self.sources for path in source.required}
        optional = [path for source in self.sources for path in source.optional]
        return [
            required | set(subset)
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        ]


_SYSTEM = Turn("system", optional=("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
# Layouts of common public instruction and chat datasets.
LAYOUTS = (
    Layout("messages", (_SYSTEM, TurnList("messages", "role", "content"))),
    Layout(
        "message_parts", (_SYSTEM, TurnList("messages", "role", "content", part="text"))
    ),
    Layout(
        "speakers",
        (_SYSTEM, TurnList("conversations", "from", "value", role_names=_ROLE_ALIASES)),
    ),
    Layout("turns", (TurnList("turns", "role", "text"),)),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction",), ("input",)),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM,
            Turn("user", ("instruction",), ("context",)),
            Turn("assistant", ("response",)),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "question",
        (_SYSTEM, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
)


def normalize_turns(
    records_df: DataFrame,
    record_col: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` columns, replacing any existing columns with those names.

    Records can be JSON strings, variants or structs. Only paths declared by a layout are fingerprinted, so extra
    fields are ignored. Null struct fields are treated as missing, while a JSON null role or text becomes an empty
    string. Null, malformed and unrecognized records are kept with null `layout` and `turns`. Spark treats JSON as
    malformed if it contains a string longer than 20 million characters; a struct can be up to 128 MB.
    """
    layout_names = _map_fingerprints_to_layouts(layouts)
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    parsed_col = unique_column_name(records_df, "parsed")
    record = F.col(parsed_col)
    data_type = records_df.schema[record_col].dataType
    depth = max(path.count(".") for path in known_paths) + 1
    paths = F.array_intersect(
        field_paths(record, depth, skip_nulls=isinstance(data_type, StructType)),
        F.lit(known_paths),
    )
    df = with_column_once(
        records_df, parsed_col, _as_variant(named(record_col), data_type)
    )
    df = with_column_once(
        df, "fingerprint", F.sha2(F.array_join(F.sort_array(paths), "\n"), 256)
    )
    layout_lookup = F.map_from_arrays(
        F.lit(list(layout_names)), F.lit(list(layout_names.values()))
    )
    df = df.withColumn("layout", F.try_element_at(layout_lookup, "fingerprint"))
    layout_cases = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(source.turns(record) for source in layout.sources)),
        )
        for layout in layouts
    ]
    return df.withColumn("turns", F.coalesce(*layout_cases)).drop(parsed_col)


def collect_turns(
    df: DataFrame,
    *,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate turn-level rows into one row per conversation, with its ID and a sorted `turns` array.

    Null roles and texts become empty strings. Turns are sorted by `order_col` with nulls last, and ties are broken
    by role and text. Duplicate rows are preserved. Rows with a null ID are grouped into one conversation.

    By default, a conversation must fit in one row. Setting `turns_per_part` removes this limit: it is range-partitioned
    across tasks into rows of at most that many turns, whose formatted texts can be concatenated in `part` order.
    """
    turn = _build_turn(named(role_col), named(text_col))
    sortable_turn = F.struct(
        named(order_col).isNull().alias("last"),
        named(order_col).alias("place"),
        turn.alias("turn"),
    )
    turns_df = df.select(named(id_col).alias("id"), sortable_turn.alias("ordered"))
    group_keys = ["id"]
    if turns_per_part is not None:
        if turns_per_part < 1:
            raise ValueError(f"turns_per_part must be positive, not {turns_per_part}")
        sorted_df = turns_df.repartitionByRange("id", "ordered").sortWithinPartitions(
            "id", "ordered"
        )
        # Checkpoint because recomputation could sample different range partition boundaries.
        turns_df = checkpoint_step(
            sorted_df.withColumn(
                "part", F.expr(f"monotonically_increasing_id() DIV {turns_per_part}")
            )
        )
        group_keys.append("part")
    turns = F.sort_array(F.collect_list("ordered"))["turn"]
    return (
        turns_df.groupBy(*group_keys)
        .agg(turns.alias("turns"))
        .withColumnRenamed("id", id_col)
    )


def field_paths(value: Column, depth: int, skip_nulls: bool = False) -> Column:
    """Return a variant's distinct field paths, up to `depth` levels of nested objects. `[]` denotes array elements."""
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    if skip_nulls:
        fields = F.map_filter(fields, lambda _, child: ~F.is_variant_null(child))
    get_child_paths = partial(field_paths, depth=depth - 1, skip_nulls=skip_nulls)
    empty_array = F.array().cast("array<string>")
    if depth == 1:
        return F.coalesce(F.map_keys(fields), empty_array)

    def get_entry_paths(entry: Column) -> Column:
        name, child = entry["key"], entry["value"]
        items = F.try_variant_get(child, "$", "array<variant>")
        item_paths = F.array_distinct(
            F.flatten(F.transform(items, lambda item: get_child_paths(item)))
        )
        return F.concat(
            F.array(name),
            F.transform(
                get_child_paths(child), lambda path: F.concat(name, F.lit("."), path)
            ),
            F.transform(
                F.coalesce(item_paths, empty_array),
                lambda path: F.concat(name, F.lit("[]."), path),
            ),
        )

    return F.coalesce(
        F.flatten(F.transform(F.map_entries(fields), get_entry_paths)), empty_array
    )


def _map_fingerprints_to_layouts(layouts: Sequence[Layout]) -> dict[str, str]:
    """Map each schema fingerprint to its layout name."""
    layout_names = {}
    for layout in layouts:
        for paths in layout.path_sets():
            fingerprint = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {layout_names[fingerprint]} and {layout.name} both match {sorted(paths)}"
                )
    return layout_names


def _as_variant(record: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.to_variant_object(record)
    return record if isinstance(data_type, VariantType) else F.try_parse_json(record)


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")
