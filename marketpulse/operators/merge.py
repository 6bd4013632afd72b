"""Keyed merges: latest copy per key and the two merge directions.

Arrival order is an explicit column (``seq``, ``msg_no``, ...), never the
physical row order.  ``latest_by_key`` is a ``max_by`` aggregate, which Spark
combines map-side before the shuffle, so a key holding a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  earliest: bool = False) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` (least with ``earliest``).

    NULL fields of the winning row are kept.  In ``order``, NULL sorts lowest.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranking = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)])
    pick = F.min_by if earliest else F.max_by
    reduced = df.groupBy(*keys).agg(pick(F.struct(*rest), ranking).alias("__row"))
    return reduced.select(*keys, *[F.col("__row").getField(c).alias(c) for c in rest])


def merge_keep_existing(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows win: add only incoming rows whose key is not stored."""
    keys = list(keys)
    new = incoming.join(stored.select(*keys), keys, "left_anti")
    return stored.unionByName(new, allowMissingColumns=True)


def merge_keep_incoming(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows win: keep only stored rows whose key is not incoming."""
    keys = list(keys)
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return incoming.unionByName(kept, allowMissingColumns=True)


def concat_frames(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
