"""Typed load with key validation and quarantine of rows that break it.

A row is quarantined when its name is null, when a name occurs on rows that differ,
or, in the stock ledger, when it repeats an earlier row verbatim (one copy stays
loaded). Values are otherwise loaded unchanged. Loaded and quarantined rows are
written as Parquet, and the counts are read back from what was written.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tables import SCHEMAS, conform, table_path

# Tables whose verbatim repeated rows are expected and collapse to one loaded copy.
DEDUPLICATED_TABLES = ("stock_ledger_entry",)


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: null for rows to load, else why the row is quarantined.

    Rows sharing a name differ when their whole-row fingerprints differ: a 64-bit and
    an independent 32-bit hash of the row, whose smallest and largest values per name
    are fixed-width aggregates with map-side combining. (Two differing rows would have
    to collide in both hashes at once to pass as copies.) The copy index for verbatim
    repeats keeps the row with the smallest scan id of each repeated name: a grouped
    minimum (combined map-side) joined back on that unique id, so a name with a large
    share of the rows is never gathered into one task."""
    cols = df.columns
    # As text with its nulls: hashes of columns skip nulls, so rows that differ only in
    # which of two columns is null would pass as copies.
    row = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    h1, h2 = F.xxhash64(row), F.hash(row)
    stats = df.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(h1).alias("_a1"), F.max(h1).alias("_b1"),
        F.min(h2).alias("_a2"), F.max(h2).alias("_b2"))
    stats = stats.select("_k", "_n", ((F.col("_a1") != F.col("_b1")) | (F.col("_a2") != F.col("_b2"))).alias("_conflict"))
    # Ids are given at the scan, before any shuffle, so a recomputed task gives a
    # row the same id.
    tagged = df.withColumn("_rid", F.monotonically_increasing_id()) if table in DEDUPLICATED_TABLES else df
    out = tagged.join(stats, tagged["name"] == stats["_k"], "left")
    reason = (F.when(F.col("name").isNull(), F.lit("null_name"))
              .when(F.col("_conflict"), F.lit("conflicting_name")))
    if table in DEDUPLICATED_TABLES:
        repeated = F.coalesce(F.col("_n") > 1, F.lit(False)) & ~F.coalesce(F.col("_conflict"), F.lit(False))
        once = out.filter(~repeated).withColumn("reason", reason)
        copies = out.filter(repeated)
        kept = copies.groupBy("name").agg(F.min("_rid").alias("_kept")).select("_kept", F.lit(True).alias("_keep"))
        copies = copies.join(kept, copies["_rid"] == kept["_kept"], "left")
        copies = copies.withColumn("reason", F.when(F.col("_keep").isNull(), F.lit("verbatim_repeat"))).drop(
            "_kept", "_keep")
        out = once.unionByName(copies).drop("_rid")
    else:
        out = out.withColumn("reason", reason)
    return out.drop("_k", "_n", "_conflict")


def split_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows to load, and those to quarantine with their ``reason``.

    A row alone with its name is sound. Names are counted by their hash, and only rows that share
    one, or have no name, are compared; the others are not shuffled.
    """
    named, key = df.filter(F.col("name").isNotNull()), F.xxhash64("name")
    shared = materialize(named.groupBy(key.alias("_key")).count().filter("count > 1").select("_key"), "shared_names")
    doubtful = named.join(shared, key == shared["_key"], "left_semi").unionByName(df.filter(F.col("name").isNull()))
    classified = classify_rows(materialize(doubtful, "doubtful"), table)
    sound = named.join(shared, key == shared["_key"], "left_anti")
    return sound.unionByName(classified.filter(F.col("reason").isNull()).drop("reason")), classified.filter(F.col("reason").isNotNull())


def load_and_validate(spark: SparkSession, root: str, out_dir: str,
                      tables: tuple[str, ...] | None = None) -> DataFrame:
    """Load every table with its declared schema, write loaded rows to
    ``out_dir/loaded/<table>`` and quarantined rows with a reason to
    ``out_dir/quarantine/<table>``, and return per table rows_read, rows_loaded and
    rows_quarantined. A table missing a declared column raises before any job runs.
    ``out_dir`` must not hold output of an earlier run: nothing is overwritten."""
    names = tables or tuple(SCHEMAS)
    frames = {n: conform(spark.read.parquet(table_path(root, n)), SCHEMAS[n], n) for n in names}

    def load_one(name: str) -> DataFrame:
        df = frames[name]
        to_load, to_quarantine = split_rows(df, name)
        loaded_path = os.path.join(out_dir, "loaded", name)
        bad_path = os.path.join(out_dir, "quarantine", name)
        to_load.write.mode("errorifexists").parquet(loaded_path)
        to_quarantine.write.mode("errorifexists").parquet(bad_path)
        loaded = spark.read.parquet(loaded_path).agg(F.count(F.lit(1))).scalar()
        bad = spark.read.parquet(bad_path).agg(F.count(F.lit(1))).scalar()
        read = df.agg(F.count(F.lit(1))).scalar()
        return spark.range(1).select(
            F.lit(name).alias("table_name"), read.alias("rows_read"), loaded.alias("rows_loaded"),
            bad.alias("rows_quarantined"))

    # Tables are independent: their jobs are submitted concurrently and share the executors.
    with ThreadPoolExecutor(max_workers=min(4, len(names))) as pool:
        results = list(pool.map(load_one, names))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
