"""A Merkle manifest of a table: a digest for every row, one root for the whole table, and a proof that links them.

Rows are the leaves of one tree per group, in the order of their ids; the roots of the groups are the leaves of one more
tree. The leaves of a tree are cut into aligned blocks. Each block hashes its own levels; above them, blocks trade the roots
of their subtrees in a butterfly exchange: in every round, up to ``FANOUT`` blocks whose numbers differ in one digit
form a group, learn each other's subtree roots and all hash the same parent. After the last round every block knows the
root and all that its proofs need, without a pass back down the tree.

NULLs, empty texts and texts of any length have leaves of their own; a NULL group is a group. Rows that repeat an id are
ordered by their digests. An empty table gives an empty table. Columns not named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import work_path

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS
PROOF_DDL = "array<struct<left: string, right: string>>"


def measured(value: Column) -> Column:
    """A value as text with its length in bytes before it, so that joined values can be told apart; NULL is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Leaf digest of a row with these values."""
    return F.sha2(F.concat(*map(measured, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run.left, node, run.right), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run.left, run.right)), ""), 256)


def numbered(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each leaf's ``position`` in its tree and the tree's ``n_leaves``; the sorted leaves are written once."""
    spark, path = leaves.sparkSession, work_path(leaves.sparkSession, "leaves")
    leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    tasks = placed.groupBy(tree, "task").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)  # a row for each task that holds leaves of the tree
    tasks = tasks.select(
        tree, "task", F.sum("n").over(whole).alias("n_leaves"),
        (F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first_place")).alias("shift"))
    return placed.join(tasks, [tree, "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def parents(nodes: Column) -> Column:
    """Digests of every ``FANOUT`` consecutive nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), ""), 256))


def hashed_blocks(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Aligned blocks of consecutive leaves with the ``levels`` above them and the ``node`` at their top, written once."""
    rows = numbered(leaves, tree, order)
    members = F.struct("position", *[c for c in leaves.columns if c != tree])
    blocks = rows.groupBy(tree, F.floor(F.col("position") / BLOCK_LEAVES).alias("block"), "n_leaves").agg(F.sort_array(F.collect_list(members)).alias("members"))
    blocks = blocks.withColumn("level_0", F.transform("members", lambda m: m.leaf))
    for level in range(BLOCK_LEVELS):  # a small tree ends below the top of its block
        below = F.col(f"level_{level}")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(F.col("n_leaves") > FANOUT**level, parents(below)).otherwise(below))
    path = work_path(leaves.sparkSession, "blocks")
    blocks.withColumn("node", F.col(f"level_{BLOCK_LEVELS}")[0]).drop(f"level_{BLOCK_LEVELS}").write.parquet(path)
    return leaves.sparkSession.read.parquet(path)


def exchange_roots(blocks: DataFrame, tree: str) -> DataFrame:
    """The root of every block's tree (``node``) and the part of its proof above the block (``upper``)."""
    n_blocks = F.ceil(F.col("n_leaves") / BLOCK_LEAVES)
    state = blocks.select(tree, "block", n_blocks.alias("n_blocks"), "node", F.array().cast(PROOF_DDL).alias("upper"))
    most = state.agg(F.max("n_blocks")).first()[0] or 0
    step = 1  # blocks below each node that is traded
    while step < most:
        digit, slot = F.floor(F.col("block") / step) % FANOUT, F.col("block") % step
        present = F.least(F.lit(step), F.col("n_blocks") - F.col("block") + slot)
        # the last subtree may lack blocks; those that it has also trade in the places of the missing ones
        slots = F.when((digit > 0) & (present < step), F.sequence(slot, F.lit(step - 1).cast("long"), present)).otherwise(F.array(slot))
        sent = state.withColumn("slot", F.explode(slots)).withColumn("upper", F.when(F.col("slot") == slot, F.col("upper")))
        group = Window.partitionBy(tree, F.floor(F.col("block") / (step * FANOUT)), "slot")  # FANOUT rows at most
        met = sent.withColumn("met", F.sort_array(F.collect_list(F.struct(digit.alias("digit"), "node")).over(group)))
        nodes, grows = F.transform("met", lambda m: m.node), F.col("n_blocks") > step
        own = F.array_position(F.transform("met", lambda m: m.digit), digit).cast("int")
        run = F.struct(F.array_join(F.slice(nodes, F.lit(1), own - 1), "").alias("left"), F.array_join(F.slice(nodes, own + 1, F.lit(FANOUT)), "").alias("right"))
        state = met.where(F.col("slot") == slot).select(
            tree, "block", "n_blocks", F.when(grows, F.sha2(F.array_join(nodes, ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("upper", F.array(run))).otherwise(F.col("upper")).alias("upper"))
        step *= FANOUT
    return state.drop("n_blocks")


def with_proofs(blocks: DataFrame) -> DataFrame:
    """One row per leaf with its whole ``proof``; ``blocks`` also carry what lies above them in ``upper``."""
    def run(level: int, at: Column) -> Column:
        place = F.floor(at / FANOUT**level).cast("int")
        first, own = place - place % FANOUT, place % FANOUT
        nodes = F.col(f"level_{level}")
        return F.struct(F.array_join(F.slice(nodes, first + 1, own), "").alias("left"),
                        F.array_join(F.slice(nodes, place + 2, FANOUT - 1 - own), "").alias("right"))

    height = sum(F.when(F.col("n_leaves") > FANOUT**level, 1).otherwise(0) for level in range(BLOCK_LEVELS))
    proven = F.transform("members", lambda m, i: F.struct(
        m.alias("member"), F.concat(F.slice(F.array(*[run(level, i) for level in range(BLOCK_LEVELS)]), F.lit(1), height), F.col("upper")).alias("proof")))
    kept = [c for c in blocks.columns if c not in ("members", "upper", "block", "n_leaves") and not c.startswith("level_")]
    return blocks.select(*kept, F.inline(proven)).select(*kept, "member.*", "proof").drop("position")


def manifest(table: DataFrame, id_column: str, group_column: str, columns: list[str], also: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``table``: its id, ``leaf``, ``subroot`` of its group, ``root`` and ``proof``.

    ``columns`` are those that the leaf digest covers, in this order. ``also`` names further expressions over the table whose
    values come back beside the proof.
    """
    extra = {name: value.alias(f"also_{name}") for name, value in (also or {}).items()}
    leaves = table.select(
        measured(F.col(group_column)).alias("tree"), F.col(group_column).alias("group"), F.col(id_column).alias("id"),
        row_digest(*[F.col(c) for c in columns]).alias("leaf"), *extra.values())
    blocks = hashed_blocks(leaves, "tree", ["id", "leaf"])
    tops = exchange_roots(blocks, "tree").withColumnRenamed("node", "subroot")
    first = blocks.where("block = 0").select("tree", F.col("members")[0]["group"].alias("group"))
    groups = tops.where("block = 0").join(first, "tree").select(F.lit("all").alias("forest"), "group", "tree", F.col("subroot").alias("leaf"))
    above = hashed_blocks(groups, "forest", ["group"])
    above = with_proofs(above.drop("node").join(exchange_roots(above, "forest").withColumnRenamed("node", "root"), ["forest", "block"]))
    tops = tops.join(above.select("tree", "root", F.col("proof").alias("top")), "tree")
    tops = tops.select("tree", "block", "subroot", "root", F.concat("upper", "top").alias("upper"))
    rows = with_proofs(blocks.drop("node").join(tops, ["tree", "block"]))
    return rows.select(F.col("id").alias(id_column), "leaf", "subroot", "root", "proof", *[F.col(f"also_{name}").alias(name) for name in extra])
