"""Size and record count limits for partitions."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slicewright.operators.greedy import UNLIMITED
from slicewright.session import get_segment_bytes, segment_rows

# Bytes per size unit.
UNIT_BYTES = {"KB": 1024, "MB": 1024**2, "GB": 1024**3}

_WIDE_SEGMENTS_BY_BYTES = 2
_WIDE_SEGMENTS_BY_ROWS = 16


class PartitionBudget(NamedTuple):
    """The maximum record count and total record bytes per partition. Constant within an input.

    ``limits`` holds the ``Limits`` the budget was derived from, if all inputs share them.
    """

    max_items: Column
    max_bytes: Column
    limits: "Limits | None" = None

    @classmethod
    def of(
        cls, max_bytes: Column, max_items: Column, reserved: Column | int = 0
    ) -> Self:
        """Build a budget with ``reserved`` bytes set aside for a repeated header. Non-positive limits are ignored."""
        return cls(
            max_items=F.when(max_items > 0, max_items).otherwise(UNLIMITED),
            max_bytes=F.when(max_bytes > 0, max_bytes - reserved).otherwise(UNLIMITED),
        )


@dataclass(frozen=True)
class Limits:
    """A limit on bytes, on items or on both, whichever is reached first. 0 means no limit."""

    max_bytes: int = 0
    max_items: int = 0

    def __post_init__(self):
        if self.max_bytes <= 0 and self.max_items <= 0:
            raise ValueError("a partition needs a positive size limit or item limit")

    @classmethod
    def of(cls, size: int = 0, unit: str = "MB", max_items: int = 0) -> Self:
        if unit not in UNIT_BYTES:
            raise ValueError(
                f"the size unit must be one of {', '.join(UNIT_BYTES)}, not {unit!r}"
            )
        return cls(size * UNIT_BYTES[unit], max_items)

    def budget(self, reserved: Column | int = 0) -> PartitionBudget:
        max_bytes, max_items = (
            F.lit(min(limit, UNLIMITED)) for limit in (self.max_bytes, self.max_items)
        )
        return PartitionBudget.of(max_bytes, max_items, reserved)._replace(limits=self)

    def are_wide(self, spark: SparkSession) -> bool:
        """Return whether a partition may hold too many records to list in a segment summary."""
        wide_in_bytes = (
            not 0 < self.max_bytes <= _WIDE_SEGMENTS_BY_BYTES * get_segment_bytes(spark)
        )
        return (
            wide_in_bytes
            and not 0 < self.max_items <= _WIDE_SEGMENTS_BY_ROWS * segment_rows(spark)
        )

    def closed_by(self, n_items: Column, is_last: Column) -> Column:
        """Return the reason a partition was closed: ``items``, ``end`` (of the input) or ``size``."""
        return (
            F.when(n_items == self.max_items, "items")
            .when(is_last, "end")
            .otherwise("size")
        )


def require_positive(value: int, description: str) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{description} must be a positive integer, not {value!r}")
