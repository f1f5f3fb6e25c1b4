"""The tree of conversation beginnings: how many conversations share each, and what sharing saves.

A node stands for the first turns of a conversation, and is numbered by a 128-bit
hash of them.  Totals over subtrees come from bands of a fixed number of levels.
Every node adds its figures to the nodes above it within its band only.  The nodes
at the top of the bands then form a tree that is lower by that factor, which is
summed up in the same way.  Their completed totals finally go to the nodes above
them in the next band.  So a node is copied a fixed number of times at most, and
the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.operators.ordering import ordered_positions
from gridrisk.sources.store import stored

#: Turns of one conversation whose hashes are combined in one task.
TURNS_TOGETHER = 4096
#: Conversation ids that are joined to one text at a time.
IDS_TOGETHER = 10_000
#: The number of the beginning without turns.
TOP = "named_struct('a', 0L, 'b', 0L)"


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars`` for each beginning of each conversation (``conv_id, turn, role, text``)."""
    said = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"), F.length("text").alias("chars"))
    placed = ordered_positions(said, order_by=["turn", "a", "b", "chars"], group_by=["conv_id"], name="place")
    # A beginning is the set of its turns with their places, so its hash is that of the one before it, and one more turn.
    placed = placed.select("conv_id", "place", "chars", F.floor(F.col("place") / TURNS_TOGETHER).alias("part"), *[F.xxhash64("place", c).alias(c) for c in "ab"])
    placed = stored(placed, "conversation_turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(c) for c in "ab"])
    before = parts.select("conv_id", "part", *[F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in "ab"]).where("part > 0")
    upto = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *[F.bit_xor(c).over(upto).alias(f"{c}_upto") for c in "ab"]).join(before, ["conv_id", "part"], "left")
    node = {c: F.col(f"{c}_upto").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in "ab"}
    return within.select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.struct(*[node[c].alias(c) for c in "ab"]).alias("node"),
        F.struct(*[node[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"), "chars")


def added_up(values: DataFrame) -> DataFrame:
    return values.groupBy("node", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def subtree_totals(chains: DataFrame, values: DataFrame, height: int, step: int = 1) -> DataFrame:
    """``node, depth, leaves, saved`` summed over the subtrees of all nodes in ``values``.

    ``chains`` names each node's ``parent``, ``step`` levels above it, within every
    conversation.  Depths are multiples of ``step``.
    """
    band, top = F.floor((F.col("depth") / step - 1) / height), F.col("depth") % (step * height) == 0
    climbed = Window.partitionBy("conv_id", band).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    parent = F.struct(F.col("parent").alias("node"), (F.col("depth") - step).alias("depth"))
    chains = chains.withColumn("above", F.collect_list(parent).over(climbed))
    ways = stored(chains.select("node", "depth", "above").distinct(), "tree_paths")

    def passed_up(of: DataFrame, to: Column) -> DataFrame:
        rows = ways.join(of, ["node", "depth"]).select(F.explode(to).alias("up"), "leaves", "saved")
        return rows.select("up.node", "up.depth", "leaves", "saved")

    banded = stored(added_up(values.unionByName(passed_up(values.where(~top), F.col("above")))), "band_totals")
    if ways.where(top).isEmpty():
        return banded
    tops = stored(chains.where(top).select("conv_id", "depth", "node", F.col("above")[0]["node"].alias("parent")), "band_tops")
    complete = stored(subtree_totals(tops, banded.where(top), height, step * height), "tree_totals")
    below = passed_up(complete.where("depth > 0"), F.slice("above", 2, height))
    return complete.unionByName(added_up(banded.where(~top).unionByName(below)))


def id_digests(members: DataFrame) -> DataFrame:
    """``node, digest``: the SHA-256 of the ids (``node, conv_id``) of each node, in order, with commas between.

    Ids are joined to texts of bounded size on all machines; only the hash itself
    has to run over a node's texts one after the other.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    running.update(b",")
                else:
                    done += [(*node, running.hexdigest())] if node else []
                    node, running = (a, b), hashlib.sha256()
                running.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(kinds)], names=["a", "b", "digest"])

    placed = ordered_positions(members, order_by=["conv_id"], group_by=["node"], name="place")
    part = F.floor(F.col("place") / IDS_TOGETHER).alias("part")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    texts = placed.groupBy("node", part).agg(ids.alias("ids")).select("node.a", "node.b", "part", "ids")
    found = texts.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(digest, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("node"), "digest")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ids,
    whose conversations have no turns.  Columns, for a beginning of ``depth`` turns:
    ``conv_id``, the smallest id that begins so, and ``parent_conv_id``, that of the
    beginning one turn shorter; ``n_convs``, conversations that begin so; ``n_children``,
    different next turns; ``n_leaves``, beginnings in its subtree that nobody goes on
    from, itself included; ``saved_tokens``, characters that need not be stored again
    in its subtree; ``ends_sha256``, a digest of the ids that end here.

    Turns are taken in order of ``turn``, null first; ties are put in an order that
    depends on role and text alone.  Null roles and texts count as empty, and rows
    without a conversation id are left out.  Repeated rows are turns of their own.
    Without any conversation there is no row.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    chains = stored(prefixes(turns), "prefixes")
    lengths = chains.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        others = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(0).cast("long").alias("depth"))
        lengths = lengths.unionByName(others).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    lengths = stored(lengths, "conversation_lengths")

    top = lengths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.expr(TOP).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).alias("chars"), "conv_id", "n_convs")
    nodes = chains.groupBy("node", "depth", "parent", "chars").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = stored(top.unionByName(nodes), "prefix_nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix_nodes")

    values = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    totals = subtree_totals(chains.drop("chars"), values, height)
    ended = chains.join(lengths, ["conv_id", "depth"]).select("node", "conv_id").unionByName(lengths.where("depth = 0").select(F.expr(TOP).alias("node"), "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    every = nodes.join(totals.drop("depth"), "node").join(id_digests(ended), "node", "left").join(parents, "parent", "left")
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
