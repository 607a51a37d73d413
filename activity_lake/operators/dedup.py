"""Keep one row per key.

A `row_number` window over the key is one shuffle on the key; Spark places a
partial group limit before the exchange, so repeated copies are dropped on the
map side and no key is ever collected whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   ties: Column | None = None) -> DataFrame:
    """One row per key: the first in `order` (e.g. latest `landed_at` first).

    Rows still tied after `order` are told apart by the value `ties`, largest
    first. That value is built only for keys that kept several rows, after the
    exchange, and the windows share one partitioning: the whole step is one
    shuffle, and tie-breaking costs a local sort.
    """
    by_key = Window.partitionBy(*keys)
    if ties is None:
        w = by_key.orderBy(*order)
        return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    kept = df.withColumn("_rank", F.rank().over(by_key.orderBy(*order))).where("_rank = 1")
    return _first_of_tied(kept, keys, ties).drop("_rank")


def _first_of_tied(df: DataFrame, keys: Sequence[str], ties: Column) -> DataFrame:
    """The row of each key with the largest value `ties`, which is built only for keys with several rows."""
    by_key = Window.partitionBy(*keys)
    tied = df.withColumn("_tied", F.count(F.lit(1)).over(by_key) > 1).withColumn("_ties", F.when(F.col("_tied"), ties))
    second = by_key.orderBy(F.col("_ties").desc_nulls_last())
    return tied.withColumn("_rank", F.row_number().over(second)).where("_rank = 1").drop("_tied", "_ties")


def latest_landed(df: DataFrame, key: str = "id", *tiebreak: Column, ties: Column | None = None) -> DataFrame:
    """The copy of each key with the latest `landed_at`; `tiebreak` and then
    `ties` (largest first) order copies landed at the same instant."""
    return latest_per_key(df, [key], [F.col("landed_at").desc_nulls_last(), *tiebreak], ties)


def latest_in_place(copies: DataFrame, chosen: DataFrame, key: str, place: Sequence[str], slots: int,
                    order: Sequence[Column], ties: Column) -> DataFrame:
    """As `latest_per_key`, with the rows of each `place` dealt to the same few tasks.

    `chosen` names each key once, with the `place` of its latest copy and values to
    add to it. It is told from few columns, so the wide copies move only once,
    straight to where they are stored: copies in a place other than the chosen one
    have lost, the rest are compared there. `slots` is the number of tasks,
    at most, that share a place.
    """
    added = [c for c in chosen.columns if c not in (key, *place)]
    marks = chosen.select(key, *place, F.struct(F.lit(True).alias("_is_chosen"), *added).alias("_mark"))
    dealt = copies.unionByName(marks, allowMissingColumns=True).withColumn(
        "_slot", F.pmod(F.xxhash64(key), F.lit(slots))).repartition(*place, "_slot")
    group = [key, *place, "_slot"]
    # The mark comes first among the rows of its key and place, then the latest copies.
    ranked = Window.partitionBy(*group).orderBy(F.col("_mark").isNotNull().desc(), *order)
    latest = dealt.withColumns({
        "_chosen": F.first("_mark").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_rank": F.rank().over(ranked),
    }).where("_mark IS NULL AND _chosen IS NOT NULL AND _rank = 2").drop("_mark")
    return _first_of_tied(latest, group, ties).select(*copies.columns, *[F.col("_chosen")[c].alias(c) for c in added])


def leaf_columns(fields: Sequence[T.StructField]) -> list[Column]:
    """Scalar leaves of a record: struct members, the first two array elements
    and the array size, and plain fields as they are."""
    out = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StructType):
            out += [c.getField(sub.name) for sub in f.dataType.fields]
        elif isinstance(f.dataType, T.ArrayType):
            out += [F.get(c, 0), F.get(c, 1), F.size(c)]
        else:
            out.append(c)
    return out


def tie_value(fields: Sequence[T.StructField]) -> Column:
    """A value ordering copies tied on their landing order, largest first:
    leaf by leaf. Struct comparison ranks a NULL member below any value, so
    descending order takes larger values first and a NULL last, which also
    prefers a copy over one with a value blanked out."""
    return F.struct(*[c.alias(f"l{i}") for i, c in enumerate(leaf_columns(fields))])
