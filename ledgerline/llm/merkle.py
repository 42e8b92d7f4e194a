"""Manifest of a data set as a Merkle forest, with a proof for every row.

Each group's leaves stand in order, and every three neighbours are hashed into their parent
until one node, the group's root, remains. The groups' roots make one more tree, whose root
stands for the whole data set.

An aligned block of neighbouring leaves keeps each of its levels as one run of hex digests of
fixed width. A parent is the hash of a part that holds its children, and a node's siblings are
what stands on either side of it there. Levels are bytes, as a part of a string is found only
by a walk from its start. What a block leaves at the top is a leaf of the next, shorter row of
blocks, until every group is down to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import running_totals
from ledgerline.session import materialize

FAN_OUT = 3
#: Levels that are climbed inside one block; a block has at most FAN_OUT ** LEVELS nodes.
LEVELS = 5
WIDTH = 64
RUN = FAN_OUT * WIDTH


def row_digest(*values: str | Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or a dash for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings(path: str | Column = "path") -> Column:
    """All siblings of ``path`` in one string, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "")


def _substring(text: Column, start: Column, length: Column | int) -> Column:
    return F.substring(text, start, length if isinstance(length, Column) else F.lit(length))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``nodes`` (tree, place, node and any others) with their levels as bytes.

    A tree's only block stops when one node is left; blocks of a longer tree all climb
    equally far, so that their tops are neighbours again.
    """
    size = FAN_OUT**LEVELS
    block = F.floor(F.col("place") / size)
    found = nodes.groupBy("tree", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct(*nodes.columns[1:]))).alias("members"))
    found = found.withColumn("level0", F.array_join(F.col("members.node"), "").cast("binary"))
    only = (F.col("block") == 0) & (F.size("members") < size)
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        runs = F.sequence(F.lit(0), F.floor((F.length(below) - 1) / RUN).cast("int"))
        parents = F.array_join(F.transform(runs, lambda i: F.sha2(_substring(below, i * RUN + 1, RUN), 256)), "").cast("binary")
        found = found.withColumn(f"level{k + 1}", F.when(~(only & (F.length(below) == WIDTH)), parents))
    return found.withColumn("top", F.coalesce(*[F.col(f"level{k}") for k in range(LEVELS, -1, -1)]).cast("string"))


def _no_path() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _path_in_block(place: Column) -> Column:
    """What stands beside a node and its ancestors in its block, as an array of (before, after).

    Only functions with generated code are used, else every node would get a copy of all levels first.
    """
    steps = []
    for k in range(LEVELS):
        at = F.floor(place / FAN_OUT**k).cast("int")
        run = _substring(F.col(f"level{k}"), F.floor(at / FAN_OUT).cast("int") * RUN + 1, RUN)
        own = (at % FAN_OUT) * WIDTH
        beside = F.struct(_substring(run, F.lit(1), own).cast("string").alias("before"), _substring(run, own + WIDTH + 1, RUN).cast("string").alias("after"))
        steps.append(F.when(F.col(f"level{k + 1}").isNotNull(), F.array(beside)).otherwise(_no_path()))
    return F.concat(*steps)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those and so on, down to one node for each tree."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("place")).first()[0] or 0) > 0:
        tops = _blocks(levels[-1].select("tree", "place", "node"))
        levels.append(materialize(tops.select("tree", F.col("block").alias("place"), F.col("top").alias("node")), "merkle-tops"))
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node of the lowest level with the path that leads through its tree and goes on in ``above``.

    ``above`` has one row for each node of the last level: tree, block (its place), path, and
    others that all nodes of the tree get. Each level is grouped into blocks once more, as they
    then lie where the join needs them; stored blocks would be shuffled with all their rows.
    """
    for nodes in reversed(levels[:-1]):
        rows = _blocks(nodes).join(above, ["tree", "block"]).select("*", F.posexplode("members").alias("at", "member"))
        path = F.concat(_path_in_block(F.col("at")), "path").alias("path")
        others = [c for c in above.columns if c not in ("tree", "block", "path")]
        above = rows.select("tree", F.col("member.place").alias("block"), path, *others, *[f"member.{c}" for c in nodes.columns[3:]])
    return above


def manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Prove every row's part in the root of the whole data set.

    ``leaf`` holds each row's digest (see ``row_digest``). Leaves of a group stand by rising
    ``order``, nulls first, equal ones by digest; groups by their names' bytes, null first.
    Returns the given columns with

    - subroot: the root of the row's group; a single leaf is its own root,
    - root: the root of all groups, the same in every row,
    - path: an array of (before, after), the siblings on the way from the leaf to the root.

    ``folded`` and ``siblings`` read the path. Given columns of these names are replaced.
    Repeated rows are leaves of their own. An empty table gives no rows. A group that holds
    most of the rows is numbered in several tasks.
    """
    given = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")]
    # Null must differ from every name, and come before them all.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = materialize(rows.select(F.struct(*given).alias("row"), tree.alias("tree"), F.col(leaf).alias("node"), F.col(order).alias("order"), F.lit(1).alias("one")), "merkle-leaves")
    placed = running_totals(leaves, ["tree"], [F.col("order").asc_nulls_first(), F.col("node")], "one", number="place")
    levels = _levels(materialize(placed.select("tree", (F.col("place") - 1).alias("place"), "node", "row"), "merkle-places"))

    subroot = F.struct("tree", F.col("place").alias("block"), F.col("node").alias("subroot"))
    trees = levels[-1].select(F.lit("").alias("all"), "tree", "node", subroot.alias("row"), F.lit(1).alias("one"))
    trees = running_totals(trees, ["all"], [F.col("tree")], "one", number="place")
    upper = _levels(trees.select(F.col("all").alias("tree"), (F.col("place") - 1).alias("place"), "node", "row"))
    joined = _with_paths(upper, upper[-1].select("tree", F.col("place").alias("block"), _no_path().alias("path"), F.col("node").alias("root")))
    return _with_paths(levels, joined.select("row.*", "path", "root")).select("row.*", "subroot", "root", "path")
