"""Which conversations share their beginnings, and what that sharing saves.

The conversations' turns form a trie: a node stands for one sequence of first
turns, its members are the conversations that start with it. Totals over subtrees
are gathered by time-forward processing: nodes come sorted from the deepest level
up, every node takes its children's totals from a priority queue and puts its own
there for its parent.

The trie is cut into shards for that. The turns that members still have from a
node on bound the nodes below it, and they only fall on the way down, so every
path passes from nodes of very many turns through ever lighter classes. A shard is
a subtree within one class; its tops hand their totals to the next class as rows.
There are few classes however large the table is, and a shard's queue holds at most
one entry for each node of two neighbouring levels, about `SHARD_TURNS` at most.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshline.llm.storage import stored

#: Turns that all members of a shard have from its top on, at most; small tables are cut into more shards.
SHARD_TURNS = 1_000_000
SMALLEST_SHARD = 1_000
#: Conversation ids joined into one text before they are hashed.
IDS_PER_TEXT = 100_000

WORD = r"[^\x20\x09-\x0D]+"
NODE = ("depth", "path_a", "path_b")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) to whole conversations.

    `turns` has conv_id, turn, role and text; `conversations` (conv_id) may name
    conversations without turns as well. Turns follow `turn`, a missing one first;
    equal ones follow role and text, so that repeated rows are repeated turns. A
    missing role or text counts as empty. Rows without conv_id belong to no
    conversation and are left out. Other columns are ignored. An empty table gives
    no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that
    a shared cache saves in the subtree) and ends_sha256 (SHA-256 of the ascending,
    comma-joined ids of the members that end here).
    """
    paths = stored(_paths(turns), "trie_paths")
    ids = paths.select("conv_id") if conversations is None else paths.select("conv_id").union(conversations.where("conv_id is not null").select("conv_id"))
    ids = stored(ids.distinct(), "trie_conversations")
    total = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).first()
    if not total["n_convs"]:
        return paths.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    n_turns = paths.count()
    share = n_turns // (4 * int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    limits, limit = [], min(shard_turns, max(share, min(SMALLEST_SHARD, shard_turns)))
    while limit ** (len(limits) + 1) < n_turns:
        limits.append(limit ** (len(limits) + 1))
    nodes = stored(_nodes(paths, total, limits), "trie_nodes")
    totals = _subtree_totals(nodes, len(limits))
    ends = _end_hashes(paths.where("turns_left = 0").select(*NODE, "conv_id").unionByName(_root(ids.join(paths, "conv_id", "left_anti"))))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return totals.join(ends, [*NODE], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(*RESULT)


def _root(ids: DataFrame) -> DataFrame:
    return ids.select(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("path_a"), F.lit(0).cast("long").alias("path_b"), "conv_id")


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn with the 128-bit name of the path that leads to it.

    A path's name is the exclusive or of hashes of its turns with their places, so
    taking the last turn out again gives the parent's name.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("text"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = slim.withColumn("depth", F.row_number().over(order).cast("long"))
    named = placed.withColumns({name: F.xxhash64(F.lit(seed), "depth", "role", "text") for seed, name in enumerate(("step_a", "step_b"))})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    return named.select(
        "conv_id", "depth", F.bit_xor("step_a").over(so_far).alias("path_a"), F.bit_xor("step_b").over(so_far).alias("path_b"),
        "step_a", "step_b", "words", (F.row_number().over(down) - 1).cast("long").alias("turns_left"))


def _weight_class(weight: Column, limits: list[int]) -> Column:
    return sum((F.when(weight > limit, 1).otherwise(0) for limit in limits), F.lit(0))


def _nodes(paths: DataFrame, total, limits: list[int]) -> DataFrame:
    """Every node with its members, parent, weight class, and the top of its shard."""
    nodes = stored(
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
            F.sum(F.col("turns_left") + 1).alias("weight"))
        .select(*NODE, "first", "n_convs", "words", _weight_class(F.col("weight"), limits).alias("weight_class")), "trie_members")
    # The conversations show the way from a node to its parent and to the top of its class.
    along = paths.select("conv_id", *NODE, "step_a", "step_b").join(nodes, [*NODE])
    parent = Window.partitionBy("conv_id").orderBy("depth")
    shard = Window.partitionBy("conv_id", "weight_class")
    below = along.select(
        "*", F.coalesce(F.lag("first").over(parent), F.lit(total["conv_id"])).alias("parent_conv_id"),
        F.min(F.struct(*NODE)).over(shard).alias("top")
    ).where("conv_id = first")
    found = below.select(
        *NODE, (F.col("depth") - 1).alias("parent_depth"), F.col("path_a").bitwiseXOR(F.col("step_a")).alias("parent_a"),
        F.col("path_b").bitwiseXOR(F.col("step_b")).alias("parent_b"), "conv_id", "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "weight_class", "top")
    zero = F.lit(0).cast("long")
    root = paths.sparkSession.range(1).select(
        *[zero.alias(c) for c in NODE], F.lit(-1).cast("long").alias("parent_depth"), zero.alias("parent_a"), zero.alias("parent_b"),
        F.lit(total["conv_id"]).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(total["n_convs"]).cast("long").alias("n_convs"), zero.alias("saved_tokens"), F.lit(len(limits)).alias("weight_class"),
        F.struct(*[zero.alias(c) for c in NODE]).alias("top"))
    # The heaviest class has one shard with the root as its top.
    apex = F.when(F.col("weight_class") == len(limits), F.struct(*[zero.alias(c) for c in NODE])).otherwise(F.col("top"))
    return found.unionByName(root).withColumn("top", apex)


def _subtree_totals(nodes: DataFrame, heaviest: int) -> DataFrame:
    """Nodes with n_children, n_leaves and saved_tokens of their subtrees, one weight class after the other."""
    done, handed = None, None
    sums = ("n_children", "n_leaves", "subtree_saved")
    for level in range(heaviest + 1):
        here = nodes.where(F.col("weight_class") == level)
        if handed is None:
            ready = here.select("*", *[F.lit(0).cast("long").alias(c) for c in sums])
        else:
            ready = here.join(handed, [*NODE], "left").select(*here.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums])
        flat = ready.select("top.*", *[F.col(c).alias(f"_{c}") for c in ready.columns if c != "top"]).toDF(
            "top_depth", "top_a", "top_b", *[c for c in ready.columns if c != "top"])
        ordered = flat.repartition("top_depth", "top_a", "top_b").sortWithinPartitions("top_depth", "top_a", "top_b", F.col("depth").desc(), "path_a", "path_b")
        out = stored(ordered.mapInArrow(_pass_up, flat.schema).drop("weight_class"), "trie_totals")
        done = out if done is None else done.unionByName(out)
        handed = (
            done.where("depth = top_depth and path_a = top_a and path_b = top_b")
            .groupBy(F.col("parent_depth").alias("depth"), F.col("parent_a").alias("path_a"), F.col("parent_b").alias("path_b"))
            .agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("subtree_saved").alias("subtree_saved")))
    return done.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("subtree_saved").alias("saved_tokens"))


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up subtrees, deepest nodes first; the queue holds what children left for nodes still to come."""
    queue, shard = [], None
    for batch in batches:
        names = batch.schema.names
        get = lambda c: batch.column(names.index(c)).to_pylist()
        tops = zip(get("top_depth"), get("top_a"), get("top_b"))
        keys = zip(get("depth"), get("path_a"), get("path_b"))
        parents = zip(get("parent_a"), get("parent_b"))
        children, leaves, saved = get("n_children"), get("n_leaves"), get("subtree_saved")
        for k, (top, (depth, a, b), parent, own) in enumerate(zip(tops, keys, parents, get("saved_tokens"))):
            if top != shard:
                queue, shard = [], top
            saved[k] += own
            while queue and queue[0][:3] == (-depth, a, b):
                _, _, _, more_leaves, more_saved = heapq.heappop(queue)
                children[k] += 1
                leaves[k] += more_leaves
                saved[k] += more_saved
            if not children[k]:
                leaves[k] = 1
            if (depth, a, b) != top:
                heapq.heappush(queue, (1 - depth, *parent, leaves[k], saved[k]))
        totals = {"n_children": children, "n_leaves": leaves, "subtree_saved": saved}
        yield pa.RecordBatch.from_arrays([pa.array(totals[c], pa.int64()) if c in totals else batch.column(k) for k, c in enumerate(names)], schema=batch.schema)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node.

    Ids are joined in many tasks first, so the one task that must hash a node's ids
    in order reads few, long texts and keeps none of them.
    """
    texts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / F.lit(IDS_PER_TEXT)).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.mapInArrow(_hash_texts, "depth long, path_a long, path_b long, ends_sha256 string")


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=[*NODE, "ends_sha256"])

    node, digest = None, None
    for batch in batches:
        found = []
        for *key, _, text in zip(*[c.to_pylist() for c in batch.columns]):
            if key != node:
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if found:
            yield rows(found)
    if node is not None:
        yield rows([(*node, digest.hexdigest())])
