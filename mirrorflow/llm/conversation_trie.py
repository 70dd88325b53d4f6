"""Shared beginnings of conversations, and what caching them would save.

Every distinct sequence of first turns is a node of a prefix tree, below the empty
sequence. Sums over whole subtrees come from an Euler tour: each node is entered and
left once, the two arcs of every node are linked into one list in the order of a walk
around the tree, and sums along that list, taken where a node is entered and where
it is left, differ by exactly what lies in its subtree. Neither deep nor broad trees
gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorflow.llm.list_ranking import SHORT, STEP, sums_to_end
from mirrorflow.llm.turns import BLOCK_BITS, EMPTY_SHA256, digest_groups, number_turns, running
from mirrorflow.session import write_and_read

CHILD_GROUPS = 1024  # a node's children are linked up in so many groups


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, bytes): each turn's prefix and the one before, as 128 bits.

    A prefix is the exclusive or of its turns' hashes, each taken with its depth, so
    that equal sequences, and only those, are equal.
    """
    hashes = {name: F.xxhash64(F.lit(name), "pos", "role", "text") for name in ("a", "b")}
    rows = number_turns(turns).select("conv_id", F.col("pos").alias("depth"), *[h.alias(f"own_{n}") for n, h in hashes.items()], F.octet_length("text").cast("long").alias("bytes"))
    rows = write_and_read(rows, "prefixes")
    block = F.shiftright("depth", BLOCK_BITS)
    summed = running(rows, ["depth"], block, {n: F.col(f"own_{n}") for n in hashes}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return summed.select("conv_id", "depth", "a", "b", *[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"up_{n}") for n in hashes], "bytes")


def _tour(tree: DataFrame) -> DataFrame:
    """The arcs of an Euler tour: id, next, leaves and saved. Node n is entered by arc 2n and left by 2n + 1."""
    group = F.pmod(F.xxhash64("node"), F.lit(CHILD_GROUPS))
    children = tree.where("parent is not null").select("node", "parent", group.alias("part"))
    in_part = Window.partitionBy("parent", "part").orderBy("node")
    siblings = children.select("node", "part", F.lead("node").over(in_part).alias("sibling"))
    parts = children.groupBy("parent", "part").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
    parts = write_and_read(parts, "child_groups")
    across = parts.select(F.col("last").alias("node"), F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("onward"))
    below = parts.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "part").alias("child"), F.sum("n").alias("n_children"))
    linked = (
        tree.join(below, "node", "left").join(siblings, "node", "left").join(across, "node", "left")
        .select("node", "parent", "child", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("sibling", "onward").alias("sibling"), "saved")
    )
    enter = F.struct(
        (F.col("node") * 2).alias("id"), F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("next"),
        F.col("child").isNull().cast("long").alias("leaves"), F.col("saved"),
    )
    leave = F.struct(
        (F.col("node") * 2 + 1).alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"),
    )
    return linked.select("n_children", F.explode(F.array(enter, leave)).alias("arc")).select("n_children", "arc.*")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, step: int = STEP, short: int = SHORT) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) in `turns`, the empty one included.

    * conv_id, depth: the smallest conversation that begins so, and the number of turns;
    * parent_conv_id: conv_id of the sequence without its last turn, null at depth 0;
    * n_convs: conversations that begin so; n_children: different next turns;
    * n_leaves: sequences below, or this one, that none continues;
    * saved_tokens: bytes of last turns that need not be processed again, each once for
      every conversation but the first, here and below;
    * ends_sha256: digest of the ids, ascending and joined by commas, of the conversations
      that end here; of the empty string if there are none.

    `turns` holds conv_id, turn, role and text; turns are ordered as number_turns says.
    `conversations` (conv_id) adds those without any turn. Without conversations there
    are no rows. `step` and `short` are those of the list ranking.
    """
    prefixes = write_and_read(_prefixes(turns), "prefixes")
    known = prefixes.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    ends = (
        prefixes.select("conv_id", F.struct("depth", "a", "b").alias("last"))
        .unionByName(known.distinct().select("conv_id", F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b")).alias("last")))
        .groupBy("conv_id").agg(F.max("last").alias("last")).select("conv_id", "last.*")
    )
    ends = write_and_read(ends, "conversation_ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("up_a"), zero.alias("up_b"), zero.alias("bytes"))
    nodes = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), F.max("bytes").alias("bytes")
    )
    nodes = write_and_read(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "prefix_nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(above, ["depth", "up_a", "up_b"], "left").select(
        "node", "parent", "conv_id", "depth", "a", "b", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")
    )
    tree = write_and_read(tree, "prefix_tree")
    arcs = write_and_read(_tour(tree), "euler_tour")
    sums = sums_to_end(arcs, ["leaves", "saved"], step, short)
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtree = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(F.sum(F.col("leaves") * sign).alias("n_leaves"), F.sum(F.col("saved") * sign).alias("saved_tokens"))
    digests = digest_groups(ends.withColumn("id_text", F.col("conv_id").cast("string")), ["depth", "a", "b"], ["conv_id"], "id_text", ",")
    return (
        tree.join(arcs.where("id % 2 = 0").select(F.shiftright("id", 1).alias("node"), "n_children"), "node")
        .join(subtree, "node")
        .join(digests, ["depth", "a", "b"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
    )
