"""Merkle manifest: one digest that stands for every row of a dataset, and a proof for each row.

Rows are the leaves of one tree per group, in the order of their keys; the roots of
these trees, in the order of their groups, are the leaves of one more tree, whose
root is the manifest's. Every two neighbouring digests become the SHA-256 of both
(a last one alone, of itself), written as hexadecimal text, until one is left.

``build`` writes the levels of all trees as rows. A row holds up to 1024 neighbouring
nodes with the ten levels above them, so a group of any size is hashed in bounded
pieces, and it names the node that they lead to. ``prove`` climbs from all leaves at
once with a recursive query: at each step a leaf gathers the siblings on its way and
folds the digest that is claimed for it into the one above. It ends at the root only
if the claimed row is the one that the manifest was built from.

Rows with equal or null keys (null first) are leaves of their own, ordered by digest;
rows without a group form the first group. A single row's digest is its group's
root, and a single group's root that of the manifest. An empty table has no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.llm.staging import materialize
from flowlane.session import setting

#: Levels that a stored row spans; it holds up to 2 ** LEVELS nodes.
LEVELS = 10
#: A node is stored once for this many leaves below it, so that no row meets more of them in a join.
LEAVES_PER_COPY = 2**16
#: The tree over the groups' roots; names of the groups' own trees are empty or begin with "=".
TOP_TREE = "top"


def digest(*fields: Column) -> Column:
    """SHA-256 of fields: each "-" if null, else its length in UTF-8 bytes, a colon and its value as text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """Stored levels: ``leaves`` of all groups, and the ``nodes`` above them up to the root."""

    leaves: DataFrame
    nodes: DataFrame


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number each tree's leaves from 0 in their order, without bringing a tree into one task."""
    placed = materialize(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row_id", F.monotonically_increasing_id()),
        "manifest-leaves").withColumn("task", F.shiftright("row_id", 33))
    of_tree = Window.partitionBy("tree")
    # One row for each task and each tree in it.
    stretches = placed.groupBy("tree", "task").agg(F.min("row_id").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", "first", F.sum("n").over(of_tree).alias("size"), (F.sum("n").over(of_tree.orderBy("task")) - F.col("n")).alias("earlier"))
    return placed.join(stretches, ["tree", "task"]).withColumn("place", F.col("earlier") + F.col("row_id") - F.col("first")).drop("task", "row_id", "first", "earlier")


def _hashed_pairs(nodes: Column) -> Column:
    """The next level: every two neighbours hashed together, a last one alone."""
    pair = lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256)
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), pair)


def _stored_level(nodes: DataFrame, height: int) -> DataFrame:
    """Hash neighbouring nodes (tree, place, size, leaves, name, digest) up to LEVELS levels, or to their tree's root."""
    rows = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block")).agg(
        F.first("size").alias("size"), F.sum("leaves").alias("leaves"), F.sort_array(F.collect_list(F.struct("place", "digest", "leaves", "name"))).alias("nodes"))
    rows = rows.withColumn("level_0", F.col("nodes.digest"))
    for i in range(LEVELS):
        below = F.col(f"level_{i}")
        rows = rows.withColumn(f"level_{i + 1}", F.when(F.col("size") > 2**i, _hashed_pairs(below)).otherwise(below))
    is_last = F.col("size") <= 2**LEVELS
    above = F.when(~is_last, F.concat_ws(":", F.lit(height + 1), "block", "tree")).when(F.col("tree") != TOP_TREE, F.concat(F.lit("root:"), "tree"))
    return materialize(rows.select(
        "tree", "block", "size", "leaves", "nodes", F.array(*[f"level_{i}" for i in range(LEVELS)]).alias("levels"),
        F.get(f"level_{LEVELS}", F.lit(0)).alias("top"), is_last.alias("is_last"), above.alias("above")), "manifest-level")


def _tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of trees, from their leaves until each has its root."""
    levels = [_stored_level(leaves, 0)]
    while not (unfinished := levels[-1].where("NOT is_last")).isEmpty():
        levels.append(_stored_level(unfinished.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / 2**LEVELS).alias("size"), "leaves", F.col("above").alias("name"), F.col("top").alias("digest")), len(levels)))
    return levels


def _with_siblings(level: DataFrame) -> DataFrame:
    """A row for each node: the digests to its left and right at each level up to the node ``above``."""
    path = """transform(filter(sequence(0, size(levels) - 1), k -> size > shiftleft(1L, k)), k -> named_struct(
        'before', if(shiftright(i, k) % 2 = 1, get(levels[k], shiftright(i, k) - 1), ''),
        'after', if(shiftright(i, k) % 2 = 0, coalesce(get(levels[k], shiftright(i, k) + 1), ''), '')))"""
    copies = lambda leaves: F.ceil(F.col(leaves) / LEAVES_PER_COPY)
    return level.select("*", F.posexplode("nodes").alias("i", "node")).select(
        "node.place", "node.name", "node.digest", copies("node.leaves").alias("copies"), F.expr(path).alias("path"),
        "above", copies("leaves").alias("copies_above"), F.when(F.col("above").isNull(), F.col("top")).alias("root"))


def build(rows: DataFrame, key: str, group: str, digest: Column, claim: Column) -> Manifest:
    """Hash all rows into one root; ``digest`` is a row's own, ``claim`` the one that ``prove`` is to check."""
    # Rows are read once; what follows works with their digests.
    leaves = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.lit(1).cast("long").alias("leaves"),
        F.col(key).alias("key"), digest.alias("digest"), claim.alias("claim")), "manifest-digests")
    numbered = _numbered(leaves, ["key", "digest", "claim"])
    group_levels = _tree_levels(numbered.withColumn("name", F.struct("key", "claim")))
    roots = reduce(DataFrame.union, [level.where("is_last").select("tree", "leaves", F.col("above").alias("name"), F.col("top").alias("digest")) for level in group_levels])
    top_levels = _tree_levels(_numbered(roots.select(F.lit(TOP_TREE).alias("tree"), F.col("tree").alias("group"), "leaves", "name", "digest"), ["group"]))
    nodes = reduce(DataFrame.union, map(_with_siblings, group_levels[1:] + top_levels))
    nodes = nodes.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    # Once they are written, Spark knows how few they are and broadcasts them to the leaves while that pays.
    return Manifest(_with_siblings(group_levels[0]), materialize(nodes, "manifest-nodes"))


# Every leaf is written again at each step, so digests travel in bytes, half as long as their text.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT name.key AS key, place, unhex(digest) AS digest,
         unhex(aggregate(path, name.claim, (own, s) -> sha2(concat(s.before, own, s.after), 256))) AS folded,
         unhex(array_join(transform(path, s -> concat(s.before, s.after)), '')) AS siblings,
         above, copies_above, CAST(NULL AS BINARY) AS group_root, unhex(root) AS root
  FROM {leaves}
  UNION ALL
  SELECT c.key, c.place, c.digest,
         unhex(aggregate(n.path, lower(hex(c.folded)), (own, s) -> sha2(concat(s.before, own, s.after), 256))),
         concat(c.siblings, unhex(array_join(transform(n.path, s -> concat(s.before, s.after)), ''))),
         n.above, n.copies_above, coalesce(c.group_root, if(startswith(n.name, 'root:'), unhex(n.digest), NULL)), unhex(n.root)
  FROM climb c JOIN {nodes} n ON n.name = c.above AND n.copy = pmod(c.place, c.copies_above)
)
SELECT key, lower(hex(digest)) AS digest, lower(hex(group_root)) AS group_root, lower(hex(root)) AS root,
       lower(hex(siblings)) AS proof, lower(hex(folded)) AS folded_root, folded = root AS verified
FROM climb WHERE above IS NULL
"""


def prove(manifest: Manifest) -> DataFrame:
    """For each leaf its ``digest``, its group's root, the ``root``, the siblings on its way (``proof``) and where its claim leads."""
    spark = manifest.leaves.sparkSession
    # Every leaf is a row at each step, so the query must not stop at a number of rows.
    with setting(spark, "spark.sql.cteRecursionRowLimit", "-1"):
        return materialize(spark.sql(CLIMB, leaves=manifest.leaves, nodes=manifest.nodes), "manifest-proofs")
