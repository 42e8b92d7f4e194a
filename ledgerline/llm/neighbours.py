"""Rows of a table together with the row that follows them, without sorting it in one task."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges for each shuffle partition, so that uneven ones even out.
RANGES = 4


def dealt_by_range(rows: DataFrame, id_col: str) -> DataFrame:
    """Deal rows to tasks by ranges of a whole-number id, highest first, each with its follower.

    Adds ``_range`` and ``_guest``. Sorted by ``_range``, ``_guest`` and falling id, every row
    is followed by its successor in the whole table: the first row of the next range is also
    there as a guest, and the first row of all after the last. Only the ids are read to find
    the ranges. Rows with a null id come last.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select(F.col(id_col).cast("double").alias("id"))
    cuts = sorted({-c for c in ids.approxQuantile("id", [i / (parts * RANGES) for i in range(1, parts * RANGES)], 0.1 / (parts * RANGES))}) if ids.head(1) else []

    @F.pandas_udf("int")
    def range_of(found: pd.Series) -> pd.Series:
        return found.map(lambda x: len(cuts) + 1 if x is None or x != x else bisect_left(cuts, -x)).astype("int32")

    first = {r["_range"]: r["top"] for r in ids.groupBy(range_of("id").alias("_range")).agg(F.max("id").alias("top")).collect()}
    order = sorted(first)
    hosts = {(at, first[at]): order[i - 1] for i, at in enumerate(order)}

    @F.pandas_udf("array<struct<_range:int,_guest:boolean>>")
    def places(found: pd.Series) -> pd.Series:
        def of(x: float | None) -> list[dict]:
            x = None if x is None or x != x else x
            at = len(cuts) + 1 if x is None else bisect_left(cuts, -x)
            own = [{"_range": at, "_guest": False}]
            return [*own, {"_range": hosts[at, x], "_guest": True}] if (at, x) in hosts else own

        return found.map(of)

    dealt = rows.withColumn("_places", places(F.col(id_col).cast("double"))).withColumn("_place", F.explode("_places"))
    dealt = dealt.select(*rows.columns, "_place.*").repartition(parts, "_range")
    return dealt.sortWithinPartitions("_range", "_guest", F.col(id_col).desc_nulls_last())
