"""Canonical turns as training text with a loss mask, and back, with built-in functions only."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestore.llm.steps import named, unique_column_name, with_column_once

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""A turn is `start`, its role, a line feed, its text, `end` and a line feed.

    Inside roles and texts a backslash is written as `\0`, `start` as `\1` and `end` as `\2`; inside roles a line feed
    is `\3`. So no text can open or close a turn, and every text can be restored.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.start, self.end)
        pairs = product(markers, repeat=2)
        overlap = any(
            second.startswith(first[at:])
            for first, second in pairs
            for at in range(1, len(first))
        )
        if (
            overlap
            or self.start in self.end
            or self.end in self.start
            or re.search(r"[\\\n\d]", "".join(markers))
        ):
            raise ValueError(
                "markers must not overlap, nor hold backslashes, line feeds or digits"
            )

    def render(self, chats: DataFrame, turns_col: str = "turns") -> DataFrame:
        """Every row with `formatted` and `loss_spans`, which replace columns of those names.

        A span is the escaped text of one trained turn, in code points from `start` up to but not including `end`.
        No turns give an empty text, and null turns give null. A null role or text is empty.
        """
        parts = unique_column_name(chats, "parts")
        rows = with_column_once(
            chats, parts, F.transform(named(turns_col), self._escaped_parts)
        )
        closing = self.end + "\n"
        written = F.transform(
            parts, lambda part: F.concat(part["head"], part["body"], F.lit(closing))
        )

        def span(part: Column, turn_end: Column) -> Column:
            end = turn_end - len(closing)
            return F.when(
                part["trained"],
                F.struct(
                    (end - F.length(part["body"])).alias("start"), end.alias("end")
                ),
            )

        turn_ends = _prefix_sums(
            F.transform(written, lambda turn: F.length(turn).cast("long"))
        )
        spans = F.array_compact(F.zip_with(parts, turn_ends, span))
        return rows.withColumns(
            {"formatted": F.array_join(written, ""), "loss_spans": spans}
        ).drop(parts)

    def parse(self, formatted: Column) -> Column:
        """The turns that a formatted text was made from."""

        def turn(written: Column) -> Column:
            halves = F.split(
                F.substring(written, len(self.start) + 1, 2**31 - 1), "\n", 2
            )
            return F.struct(
                self._unescape(halves[0]).alias("role"),
                self._unescape(halves[1]).alias("text"),
            )

        return F.transform(
            F.filter(
                F.split(formatted, rf"\Q{self.end}\E\n"), lambda written: written != ""
            ),
            turn,
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All that lies under the loss mask, unescaped and joined."""

        # With four bytes per code point, a span is found without counting the characters before it.
        def under_mask(wide: Column) -> Column:
            def text(span: Column) -> Column:
                part = F.substring(
                    wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
                )
                return F.decode(
                    F.concat(F.lit("\ufeff".encode("utf-32-be")), part), "UTF-32"
                )

            return F.array_join(F.transform(loss_spans, text), "")

        return self._unescape(_evaluate_once(F.encode(formatted, "UTF-32"), under_mask))

    def _escaped_parts(self, turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        codes = self._codes()
        return F.struct(
            F.concat(F.lit(self.start), _replace_each(role, codes), F.lit("\n")).alias(
                "head"
            ),
            _replace_each(text, codes[:-1]).alias("body"),
            role.isin(*self.trained_roles).alias("trained"),
        )

    def _unescape(self, text: Column) -> Column:
        return _replace_each(
            text, [(code, control) for control, code in reversed(self._codes())]
        )

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (control, f"{_ESCAPE}{code}")
            for code, control in enumerate((_ESCAPE, self.start, self.end, "\n"))
        ]


def _replace_each(text: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda result, pair: F.replace(result, F.lit(pair[0]), F.lit(pair[1])),
        pairs,
        text,
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, although `use` refers to it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _prefix_sums(values: Column) -> Column:
    """Inclusive prefix sums of an array, in log2(n) passes that each add the value twice as far back."""

    def add_earlier(sums: Column, level: Column) -> Column:
        distance = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - distance), F.lit(0)),
        )

    def scan(bound: Column) -> Column:
        last_level = F.floor(F.log2(F.greatest(F.size(bound), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_level), bound, add_earlier)

    return _evaluate_once(values, scan)
