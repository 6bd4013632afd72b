"""Numbers that feeds deliver as strings with digit grouping (``12,34,567``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"


def _ungrouped(value: Column) -> Column:
    return F.regexp_replace(value, ",", "")


def to_price(value: Column) -> Column:
    """decimal(18,4) of a grouped number string; NULL for ``-`` or junk."""
    return _ungrouped(value).try_cast(PRICE_TYPE)


def to_volume(value: Column) -> Column:
    """bigint of a grouped integer string; NULL for ``-`` or junk."""
    return _ungrouped(value).try_cast("bigint")
