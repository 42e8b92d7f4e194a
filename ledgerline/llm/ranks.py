"""Gapless numbering of rows within keys, for keys that may hold most of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``keys``, without gaps.

    Rows of a key are dealt over as many parts as there are shuffle partitions, numbered in
    each part, and moved by the sizes of the parts before; no task gets a whole key. Rows
    equal in ``order`` are interchangeable. ``rows`` is read twice: pass a written table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys, "_part").count()
    starts = sizes.select(*keys, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place: Column = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    numbered = dealt.withColumn("_place", place)
    return numbered.join(starts, [*keys, "_part"]).withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_part", "_start", "_place")
