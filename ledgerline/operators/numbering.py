"""Numbering rows of a whole book in order, without a single-task window.

``Window.orderBy`` without a partition sends every row to one task. Instead the rows
are range-partitioned on the book's full sort key (which is unique, so Spark's
sampled range bounds split even a day or voucher holding a large share of the rows)
and sorted within partitions. Each row is tagged with its partition and its place in
the partition, the tagged rows are written once to the shared folder (which fixes
the partitioning), and a table of one row per partition gives running offsets that
are broadcast back. This is the DataFrame form of ``zipWithIndex``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def written_in_order(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` written once in ``order``, which must be total. ``_rowid`` grows over the whole
    table; ``_part`` is the row's range partition."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_rowid", F.monotonically_increasing_id()), "numbered")
    return tagged.withColumn("_part", F.shiftright(F.col("_rowid"), _ROW_BITS))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_next``: the given columns of the following row of a table ``written_in_order``,
    null at its end. A partition's last row looks at where the next partition begins."""
    here = F.struct(*columns)
    begins = rows.groupBy("_part").agg(F.min_by(here, "_rowid").alias("_begin"))
    # One row per range partition.
    begins = begins.select(F.col("_part").alias("_p"), F.lead("_begin").over(Window.orderBy("_part")).alias("_begin"))
    ahead = F.lead(here).over(Window.partitionBy("_part").orderBy("_rowid"))
    out = rows.withColumn("_next", ahead).join(F.broadcast(begins), F.col("_part") == F.col("_p"), "left")
    return out.withColumn("_next", F.coalesce("_next", "_begin")).drop("_p", "_begin")


def number_rows(df: DataFrame, order: list[Column], name: str = "line_no", partitions: int | None = None,
                firsts: dict[str, str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` over the whole input.

    ``order`` must be a total order (end it with a unique key) for the numbers to be
    deterministic. The result is read from a written table; numbers are gap-free.
    ``firsts`` (new column -> column) marks rows whose value differs from the row before.
    """
    firsts = firsts or {}
    tagged = written_in_order(df, order, partitions).withColumnRenamed("_part", "_p")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy(F.col("_p").alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.max("_rowid").alias("_last"))
    # One row per range partition: a small, bounded table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    if firsts:
        # The row before a partition's first one is the last of the partition before.
        ends = tagged.join(F.broadcast(offsets.select("_before")), F.col("_rowid") == F.col("_before")).select(
            "_before", *[F.struct(F.col(value).alias("v")).alias(f"_end_{new}") for new, value in firsts.items()])
        offsets = offsets.join(ends, "_before", "left")
    within = F.col("_rowid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    for new, value in firsts.items():
        above = F.lag(F.struct(F.col(value).alias("v"))).over(Window.partitionBy("_p").orderBy("_rowid"))
        tagged = tagged.withColumn(f"_above_{new}", above)
    out = tagged.join(F.broadcast(offsets), F.col("_p") == F.col("_part"))
    for new, value in firsts.items():
        above = F.coalesce(f"_above_{new}", f"_end_{new}")
        out = out.withColumn(new, above.isNull() | ~above["v"].eqNullSafe(F.col(value))).drop(f"_above_{new}", f"_end_{new}")
    return out.withColumn(name, (F.col("_off") + within + 1).cast("long")).drop("_rowid", "_p", "_part", "_off", "_before")


def running_totals(df: DataFrame, group: list[str], order: list[Column], amount: str, number: str = "line_no",
                   total: str = "balance") -> DataFrame:
    """Add each row's 1-based place in its group and the sum of ``amount`` up to it; see ``running_sums``."""
    return running_sums(df, group, order, {total: amount}, number)


def running_sums(df: DataFrame, group: list[str], order: list[Column], sums: dict[str, str], number: str = "line_no") -> DataFrame:
    """Add each row's 1-based place in its group and running sums, given as new name -> amount.

    ``order`` must be a total order within a group. Rows are range-partitioned on group and
    order, so a group with a large share of the rows is split. Sums run within a partition;
    what a group had in earlier partitions is added from a table with at most one row per
    partition, as only the first group of a partition can have begun before it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order)
    tagged = materialize(ranged.withColumn("_part", F.spark_partition_id()), "running")
    so_far = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A row counts 1 towards its place.
    added = {number: F.lit(1), **{name: F.col(amount) for name, amount in sums.items()}}
    parts = tagged.groupBy("_part", *group).agg(*[F.sum(value).alias(f"_s_{name}") for name, value in added.items()])
    begun = parts.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in group],
                         *[F.sum(f"_s_{name}").over(earlier).alias(f"_b_{name}") for name in added]
                         ).filter(F.col(f"_b_{number}").isNotNull())
    same = F.col("_part") == F.col("_p")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    rows = tagged.select("*", *[F.sum(value).over(so_far).alias(f"_s_{name}") for name, value in added.items()])
    return rows.join(F.broadcast(begun), same, "left").select(
        *df.columns, *[(F.col(f"_s_{name}") + F.coalesce(f"_b_{name}", F.lit(0))).alias(name) for name in added])


def stored_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Place of each row in stored order (file, then row within file), from 1.

    Uses the Parquet reader's hidden ``_metadata`` columns, so it needs a DataFrame
    read straight from Parquet files. Offsets per file come from one small
    aggregation; no row-level window or single task is involved.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    files = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(F.col("_file").alias("_f"), "_off")
    # One row per input file; Spark broadcasts them when they are few.
    out = tagged.join(files, tagged["_file"] == files["_f"])
    return out.withColumn(name, (F.col("_off") + F.col("_row") + 1).cast("long")).drop("_file", "_row", "_f", "_off")
