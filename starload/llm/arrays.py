"""Folding long arrays inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 256  # items folded before their lists are appended to the whole


def fold_lists(items: Column, first: Column, names: list[str], lists: list[str], add: Callable[[Column, Column], Column]) -> Column:
    """``F.aggregate(items, first, add)`` for a state struct whose fields ``lists`` grow by every item.

    Appending copies a list, so adding items one by one takes quadratic time.  Here each run of
    items starts with empty lists, which are appended once.  ``names`` are all fields of the state.
    """
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / RUN).cast("int")),
                       lambda i: F.slice(items, i * RUN + 1, F.lit(RUN)))

    def add_run(state: Column, run: Column) -> Column:
        start = F.struct(*[(F.slice(state[n], F.lit(1), F.lit(0)) if n in lists else state[n]).alias(n) for n in names])
        join = lambda s: F.struct(*[(F.concat(state[n], s[n]) if n in lists else s[n]).alias(n) for n in names])
        return F.aggregate(run, start, add, join)

    return F.aggregate(runs, first, add_run)


PIECE = 4096  # characters


def with_parts(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(part)``, where ``part(start, length)`` is a piece of ``text``, counted from 0.

    Finding a place in a text means reading it from its start.  The text is cut into pieces once, so that many
    parts of a long text take time in proportion to their own length.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def bound(cut: Column) -> Column:
        def part(start: Column, length: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            last = F.floor((start + length) / PIECE).cast("int")
            return F.substring(F.array_join(F.slice(cut, first + 1, last - first + 1), ""), start - first * PIECE + 1, length)

        return use(part)

    return F.transform(F.array(pieces), bound)[0]  # a lambda's argument is evaluated once
