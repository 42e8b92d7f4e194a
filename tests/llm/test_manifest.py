"""The Merkle manifest against a plain tree built in Python. All rows are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and for each leaf its siblings from the bottom up."""
    nodes, at, beside = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3 :][:3]
            beside[i] += "".join(run[: place % 3] + run[place % 3 + 1 :])
        at = [place // 3 for place in at]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    """(id, source, leaf, root of the source, root of all, siblings) of every row."""
    groups = {}
    for i, source, text in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)))
        groups.setdefault(source, []).append(((i is not None, i or 0), leaf, i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf, _ in sorted(groups[s], key=lambda g: g[:2])]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    return sorted(str((i, s, leaf, trees[s][0], root, low + high)) for s, high in zip(names, above) for (_, leaf, i), low in zip(sorted(groups[s], key=lambda g: g[:2]), trees[s][1]))


def found(rows):
    leaves = rows.withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    proven = merkle.manifest(leaves).select("doc_id", "source", "leaf", "subroot", "root", merkle.siblings().alias("siblings"), merkle.folded("leaf").alias("folded"))
    got = proven.collect()
    assert all(r.folded == r.root for r in got)
    return sorted(str(tuple(r)[:6]) for r in got)


@pytest.mark.parametrize("size", [1, 4, 243, 800])
def test_manifest_equals_a_plain_tree(spark, size):
    """Sources of one leaf, of a full block, and of more; null sources, ids and texts; repeated rows."""
    rows = [(i, "big", f"text {i} é") for i in range(size)] + [(5, "", "a"), (6, "é", None), (None, None, "b"), (7, None, ""), (7, None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    assert found(frame.withColumn("root", F.lit("clash"))) == expected(rows)


def test_a_changed_or_missing_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "s", f"text {i}") for i in range(20)], "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))
    leaves = rows.withColumn("leaf", merkle.row_digest("doc_id", "source", "text")).withColumn("copy", merkle.row_digest("doc_id", "source", changed))
    proven = merkle.manifest(leaves)
    assert [r.doc_id for r in proven.where(merkle.folded("copy") != F.col("root")).collect()] == [7]
    fewer = merkle.manifest(leaves.where("doc_id <> 19"))
    assert fewer.first().root != proven.first().root


def test_an_empty_table_has_no_manifest(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(rows).count() == 0


def test_blocks_are_not_shuffled_to_meet_what_stands_above_them(spark, capsys):
    rows = spark.range(800).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merkle.manifest(rows).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("level0#" in columns for columns in shuffled)


def test_paths_are_cut_from_levels_in_generated_code(spark, capsys):
    """Otherwise each row of a block would get a copy of all its levels."""
    rows = spark.range(5).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = merkle.manifest(rows)
    proven.collect()
    proven.explain("formatted")
    assert re.search(r"Project \[codegen id : \d+\]\nOutput [^\n]*substring\(substring\(level0", capsys.readouterr().out)
