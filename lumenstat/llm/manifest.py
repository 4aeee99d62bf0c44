"""A Merkle tree over a dataset, to prove that single rows are unchanged.

Every row is a leaf.  The leaves of a group, in key order, are hashed together in runs of
``FAN`` until one node is left; the groups' nodes form a tree above them in the same way.
A row's proof holds the siblings of each node on its way to the root, so whoever knows the
root can test one row without the rest of the table.

Rows get dense places first.  On each level, lag and lead columns with fixed offsets,
masked by the place in the run and the run's length, then give the siblings, and the first
row of each run hashes its parent.  Only nodes are stored.  Proofs are put together on the
way down, by joins with tables a sixteenth the size, and are never shuffled for single rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage
from lumenstat.operators.numbering import number_rows

#: Nodes that are hashed into one parent.
FAN = 16

#: Columns of a document that its leaf covers.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: every value as its UTF-8 length, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof in one text: level by level, from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _neighbours(fan: int) -> tuple[Column, Column]:
    """The nodes of a row's run to the left and to the right of it, joined."""
    # Windows hold whole runs, and more than one, which saves sorting groups of a few rows.
    place = f"over (partition by tree, position div {fan**2} order by position)"
    slot = f"position % {fan}"
    left = [f"if({slot} >= {k}, lag(node, {k}) {place}, '')" for k in range(fan - 1, 0, -1)]
    right = [f"if({slot} + {k} < least({fan}, total - position + {slot}), lead(node, {k}) {place}, '')"
             for k in range(1, fan)]
    return F.expr(f"concat({', '.join(left)})"), F.expr(f"concat({', '.join(right)})")


def _grow(nodes: DataFrame, stage: Stage, name: str, fan: int) -> list[DataFrame]:
    """Levels ``(tree, position, total, node)`` from ``nodes`` up to one node for each tree."""
    levels = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 1
    while most > 1:
        parents = (levels[-1].withColumn("right", _neighbours(fan)[1]).where(F.col("position") % fan == 0)
                   .select("tree", F.floor(F.col("position") / fan).alias("position"),
                           F.ceil(F.col("total") / fan).alias("total"),
                           # The last node of a smaller tree waits for the higher ones.
                           F.when(F.col("total") == 1, F.col("node"))
                           .otherwise(F.sha2(F.concat("node", "right"), 256)).alias("node")))
        levels.append(stage(parents, f"{name}-{len(levels)}"))
        most = -(-most // fan)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, fan: int) -> DataFrame:
    """Give every row of the lowest level the columns of its tree in ``tops``, its ``path`` made longer by its own way up."""
    above = tops.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        left, right = _neighbours(fan)
        own = level.withColumns({"left": left, "right": right}).withColumn("up", F.floor(F.col("position") / fan))
        step = F.array(F.struct("left", "right"))
        above = (own.join(above.withColumnRenamed("position", "up"), ["tree", "up"])
                 .withColumn("path", F.when(F.col("total") == 1, F.col("path")).otherwise(F.concat(step, "path")))
                 .drop("up", "left", "right", *(["node", "total"] if level is not levels[0] else [])))
    return above if len(levels) > 1 else levels[0].join(tops, "tree")


def prove(docs: DataFrame, stage: Stage, group: str = "source", key: str = "doc_id",
          columns: Sequence[str] = COLUMNS, carry: dict[str, Column] | None = None, fan: int = FAN) -> DataFrame:
    """Build the tree over ``docs`` and return the proof of every row.

    Columns: ``key``, ``leaf``, ``subroot`` (the group's node), ``root``, ``path`` (for each
    level the digests to the left and to the right, see :func:`fold`) and those in
    ``carry``, expressions over ``docs``.  Null is a group of its own and comes first, as do
    null keys.  Repeated rows are leaves of their own; rows with the same key are ordered by
    their digest.  Very long texts only cost their hashing.  An empty table gives no rows.
    """
    carry = carry or {}
    # Stored first, as sorting by ranges reads its input twice.
    leaves = stage(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), row_digest([F.col(f"`{c}`") for c in columns]).alias("node"),
        F.struct(F.lit(0).alias("_"), *[value.alias(name) for name, value in carry.items()]).alias("carried")), "digests")
    placed = stage(number_rows(leaves, ["key", "node"], f"{stage.folder}/ordered", ["tree"], "total"), "leaves")
    trees = _grow(placed.drop("key", "carried"), stage, "nodes", fan)
    trees[0] = placed

    # The groups' top nodes are the leaves of one more tree.
    tops = trees[-1].select("tree", "node")
    upper = stage(number_rows(tops.withColumnRenamed("tree", "name"), ["name"], f"{stage.folder}/ordered-tops")
                  .withColumns({"tree": F.lit("root"), "total": F.lit(tops.count()).cast("long")}), "tops")
    levels = _grow(upper.drop("name"), stage, "upper", fan)
    levels[0] = upper
    root = levels[-1].select("tree", F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))
    ways = stage(_descend(levels, root, fan)
                 .select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "ways")
    return _descend(trees, ways, fan).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "path",
        *[F.col(f"carried.`{name}`").alias(name) for name in carry])
