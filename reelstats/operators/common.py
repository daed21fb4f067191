"""Building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = ("channel_id",),
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered 1..k in ``rank_name``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so a hot group sends at most ``k`` rows per map
    task instead of all of its rows.  ``order`` must be a total order so
    the result never depends on input order.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on group keys where a null key matches a null key.

    ``groupBy`` keeps rows with a null key as one group, so per-group values
    joined back onto rows must treat null as a key too (a plain join would
    drop them).  Spark still plans this as an equi-join (sort-merge or
    broadcast hash).  The result keeps the left side's key columns.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__key_{k}"))
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"__key_{k}" for k in keys])


def combine_parts(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Side by side, the columns of per-group tables that hold one row per group.

    Equivalent to left-joining every part onto the union of their keys
    (a null key is a group like any other), but done as one union and one
    aggregate: each part fills its own columns and leaves the others null,
    and ``first(ignorenulls)`` picks the single value a group has per
    column.  That is one shuffle of small rows instead of a join per part,
    and each part's plan is computed once.
    """
    keys = list(keys)
    types = {}
    for p in parts:
        for f in p.schema.fields:
            if f.name not in keys:
                types.setdefault(f.name, f.dataType)
    names = list(types)
    wide = [
        p.select(
            *keys,
            *[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in names],
        )
        for p in parts
    ]
    rows = wide[0]
    for w in wide[1:]:
        rows = rows.unionByName(w)
    return rows.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
