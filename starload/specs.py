"""Declarative specs: dimensions, flag conventions and foreign keys.

The loaders are generic over these specs; the order star of
``starload.plans.star`` is one configuration of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DataType, IntegerType, StringType


@dataclass(frozen=True)
class FlagConvention:
    """How a warehouse marks versions: current-flag values and first start date.

    The flush-and-fill warehouse stores ``IsCurrent`` as the text ``'Yes'``
    with a fixed first start date; the incremental warehouse stores 1 and 0
    and starts each version on its run date.  One warehouse uses one
    convention; mixing them is an error.
    """

    current: object
    closed: object
    flag_type: DataType
    first_start: int | None = None  # None: the run date's key

    def start_key(self, run_key: int) -> int:
        return self.first_start if self.first_start is not None else run_key


INCREMENTAL = FlagConvention(current=1, closed=0, flag_type=IntegerType())
FLUSH_FILL = FlagConvention(current="Yes", closed="No", flag_type=StringType(), first_start=20000101)


@dataclass(frozen=True)
class DimensionSpec:
    """A type-2 dimension: business key, tracked columns and surrogate key."""

    name: str
    business_key: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str
    start_col: str = "StartDate"
    end_col: str = "EndDate"
    flag_col: str = "IsCurrent"
    # Tracked text columns that compare ignoring case and trailing blanks.
    case_insensitive: tuple[str, ...] = field(default_factory=tuple)

    @property
    def source_columns(self) -> list[str]:
        return [*self.business_key, *self.tracked]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, *self.source_columns, self.start_col, self.end_col, self.flag_col]

    def ignoring_case(self, *cols: str) -> "DimensionSpec":
        return DimensionSpec(
            self.name, self.business_key, self.tracked, self.surrogate_key,
            self.start_col, self.end_col, self.flag_col, tuple(cols),
        )


@dataclass(frozen=True)
class ForeignKey:
    """A single-column reference from a child table to a parent table."""

    name: str
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
