"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

Every document is a set of five-word shingles. A set is split recursively: at
each node of a tree it goes on to the children of a few of its shingles, drawn
by a hash that all sets share, so that two similar sets are likely to go on
together. After DEPTH splits the sets that reached the same leaf are compared
by brute force; leaves with too many sets are first split as often again. Sets
that are still crowded then are mostly copies of one text. Jaccard distances obey
the triangle inequality, so those near the crowd's common shingles are linked with
each other without comparing them; the others are compared with all, block by
block. One run finds a pair with a fixed chance; runs are
repeated until the target recall is reached.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.llm.hashing import mix, shingles, word_hashes
from freshline.llm.storage import stored
from freshline.operators.components import connected_components
from freshline.operators.joins import bounded_broadcast
from freshline.sources.tables import read_table

SIMILARITY, RECALL = 0.8, 0.99
#: Splits of a set from root to leaf, and from a crowded leaf on; the children it goes on to at each node, on average.
DEPTH, CHILDREN = 3, 1.4
#: Largest leaf whose sets are listed in pairs; the sets of a block in larger groups.
SMALL, BLOCK = 24, 512
#: Crowds whose cores may be broadcast; a core is about as long as one of its texts.
MOST_CORES = 1_000
#: Different shingles counted at once when two blocks are compared.
COLUMNS = 4_096


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = 2 * DEPTH, children: float = CHILDREN) -> int:
    """Runs after which a pair of the given similarity has met in a leaf with a chance of `recall`.

    The worst case is a set inside a larger one: they then share only
    `similarity` of the larger one's draws at each node. The depth is that below crowded leaves.
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-similarity * children * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def leaves(tokens: np.ndarray, nodes: np.ndarray, depth: int = DEPTH, children: float = CHILDREN) -> np.ndarray:
    """The leaves that a set of hashed tokens reaches from the given nodes."""
    chance = np.uint64(min(1.0, children / max(1, len(tokens))) * (2**64 - 2**12))
    at_once = max(1, 2_000_000 // max(1, len(tokens)))  # bounds the memory for very long texts
    reached = [np.zeros(0, np.uint64)]
    for start in range(0, len(nodes), at_once):
        level = nodes[start:start + at_once]
        for _ in range(depth):
            drawn = mix(level[:, None] ^ tokens[None, :])
            level = mix(drawn[drawn <= chance] + np.uint64(1))
        reached.append(level)
    return np.unique(np.concatenate(reached))


def token_set(text: str | None) -> np.ndarray:
    return np.unique(shingles(word_hashes(text)))


def sketched(docs: DataFrame, runs: int) -> DataFrame:
    """doc_id, same (equal for equal sets, null without words), size and leaves of every document."""
    roots = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, sizes, reached = [], [], []
            for text in batch.column(1):
                tokens = token_set(text.as_py())
                sizes.append(len(tokens))
                same.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                reached.append(leaves(tokens, roots).view(np.int64) if len(tokens) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(same, pa.binary()), pa.array(sizes, pa.int32()), pa.array(reached, pa.list_(pa.int64()))],
                names=["doc_id", "same", "size", "leaves"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, same binary, size int, leaves array<bigint>")


def split_further(docs: DataFrame, crowded: DataFrame) -> DataFrame:
    """doc_id, size and leaves that sets reach from their crowded leaves (rows of doc_id, size and leaf)."""
    nodes = crowded.groupBy("doc_id").agg(F.first("size").alias("size"), F.collect_set("leaf").alias("nodes"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [leaves(token_set(text.as_py()), np.array(at.as_py(), np.int64).view(np.uint64)).view(np.int64)
                       for text, at in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(reached, pa.list_(pa.int64()))], names=["doc_id", "size", "leaves"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(nodes.hint("merge"), "doc_id")
    return texts.select("doc_id", "size", "text", "nodes").mapInArrow(split, f"doc_id {kind}, size int, leaves array<bigint>")


def gathered(sets: DataFrame) -> DataFrame:
    """A row per set and leaf that it shares with others: leaf, doc_id, size, and the leaf's sets and first id."""
    rows = sets.select("doc_id", "size", F.explode("leaves").alias("leaf"))
    leaf = rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("sets"), F.min("doc_id").alias("first"))
    return stored(rows.join(leaf.where("sets > 1"), "leaf"), "near-duplicates")


def candidates(sets: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """What to compare, from doc_id, size and leaves of distinct sets: pairs and crowds.

    Pairs are distinct ids a < b that share a leaf with up to SMALL sets. Sets
    in a larger one are split DEPTH times more, which parts texts that only have
    a passage in common. Where more than SMALL sets are still together, they
    form a crowd with all sets that such leaves connect: doc_id and crowd.
    """
    upper = gathered(sets)
    lower = gathered(split_further(docs, upper.where(f"sets > {SMALL}")))
    rows = upper.unionByName(lower).where(f"sets <= {SMALL}")
    first, second = (rows.select("leaf", F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}")) for end in "ab")
    pairs = first.join(second, "leaf").where(
        f"a < b and least(size_a, size_b) >= {similarity} * greatest(size_a, size_b)").select("a", "b").distinct()
    crowds = connected_components(lower.where(f"sets > {SMALL}").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    return stored(pairs, "near-duplicates"), crowds.select(F.col("node").alias("doc_id"), F.col("component").alias("crowd"))


def token_sets(docs: DataFrame, pairs: DataFrame, crowds: DataFrame) -> DataFrame:
    """doc_id, crowd (null outside of crowds) and tokens of the sets to compare."""
    none = F.lit(None).cast(docs.schema["doc_id"].dataType)
    ends = pairs.select(F.col("a").alias("doc_id"), none.alias("crowd")).union(pairs.select("b", none))
    wanted = ends.union(crowds.select("doc_id", "crowd")).groupBy("doc_id").agg(F.max("crowd").alias("crowd"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Half of each hash tells the shingles of two texts apart just as well.
            sets = [np.unique(token_set(text.as_py()).astype(np.uint32)).view(np.int32) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int32()))], names=["doc_id", "crowd", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Merge joins at every size: a trial on a small table then shows what a large one will shuffle.
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").select("doc_id", "crowd", "text")
    return stored(texts.mapInArrow(tokens, f"doc_id {kind}, crowd {kind}, tokens array<int>"), "near-duplicates")


def linked_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs, other than those within a crowd, whose sets have at least the given Jaccard similarity."""
    first, second = (sets.select(*[F.col(c).alias(to) for c, to in (("doc_id", end), ("crowd", f"crowd_{end}"), ("tokens", f"tokens_{end}"))]) for end in "ab")
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(first.hint("merge"), "a").join(second.hint("merge"), "b").where("(crowd_a = crowd_b) is not true")
        .where(both / (F.size("tokens_a") + F.size("tokens_b") - both) >= similarity).select("a", "b").distinct()
    )


def links_between(tokens: pa.ListArray, part: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Which sets are similar, as a square table: those of two parts with each other, or all if there is one part."""
    lengths = np.diff(tokens.offsets.to_numpy())
    owner = np.repeat(np.arange(len(lengths)), lengths)
    _, column, times = np.unique(tokens.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    both = np.zeros((len(lengths), len(lengths)))
    for start in range(0, int(shared.sum()), COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        holds = np.zeros((len(lengths), COLUMNS), np.float32)
        holds[owner[here], column[here] - start] = 1
        both += holds @ holds.T
    linked = both / (lengths[:, None] + lengths[None, :] - both) >= similarity
    np.fill_diagonal(linked, False)
    return linked & (part[:, None] != part[None, :]) if part.min() != part.max() else linked


def with_nearness(members: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The sets of crowds with `near`: whether a set is so close to its crowd's core that all near sets are similar.

    The core holds the shingles that more than half of the crowd has. Two sets are
    never further apart than both are from the core together, so sets within half
    the allowed distance are similar to each other whatever they hold.
    """
    sizes = members.groupBy("crowd").agg(F.count(F.lit(1)).alias("sets"))
    common = members.select("crowd", F.explode("tokens").alias("token")).groupBy("crowd", "token").agg(F.count(F.lit(1)).alias("n"))
    cores = common.join(bounded_broadcast(stored(sizes, "near-duplicates")), "crowd").where("2 * n > sets").groupBy("crowd").agg(F.collect_list("token").alias("core"))
    both = F.size(F.array_intersect("tokens", "core"))
    distance = 1 - both / (F.size("tokens") + F.size("core") - both)
    # The margin keeps rounding from linking sets that are just too far apart.
    near = F.coalesce(distance <= (1 - similarity) / 2 - 1e-9, F.lit(False))
    return members.join(bounded_broadcast(stored(cores, "near-duplicates"), MOST_CORES), "crowd", "left").withColumn("near", near).drop("core")


def dealt_out(members: DataFrame) -> DataFrame:
    """Rows of the sets (crowd, doc_id, near, tokens) for every two blocks of a crowd that must be compared.

    Blocks of near sets are compared with those of far ones only, so a near set is
    copied as often as there are blocks of far ones.
    """
    blocks = lambda here: F.ceil(F.count_if(here) / BLOCK).cast("int")
    parts = stored(members.groupBy("crowd").agg(blocks(~F.col("near")).alias("far_parts"), blocks(F.col("near")).alias("near_parts")), "near-duplicates")
    own = F.expr("cast(if(near, far_parts + pmod(xxhash64(doc_id), near_parts), pmod(xxhash64(doc_id), far_parts)) as int)")
    others = F.expr("if(near, far_parts, far_parts + near_parts)")
    return (
        members.join(bounded_broadcast(parts.where("far_parts > 0")), "crowd").withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select("crowd", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "tokens")
    )


def linked_crowds(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """a, b and links for the sets of each crowd: how many links a set `a` has, and a set `b` that links connect it with.

    Near sets are linked with each other as they are; the others are compared with all
    sets of the crowd, every two blocks in a group of their own, so each link is counted once.
    """
    members = stored(with_nearness(sets.where("crowd is not null").dropDuplicates(["doc_id"]), similarity), "near-duplicates")
    near = members.where("near").select("crowd", "doc_id")
    together = stored(near.groupBy("crowd").agg(F.min("doc_id").alias("b"), (F.count(F.lit(1)) - 1).alias("links")), "near-duplicates")
    linked = near.join(bounded_broadcast(together), "crowd").where("links > 0").select(F.col("doc_id").alias("a"), "b", "links")
    dealt = dealt_out(members)

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_pylist()
        group = group.take(pa.array(list({name: k for k, name in enumerate(ids)}.values())))  # repeated rows count once
        names, part = group["doc_id"].combine_chunks(), group["part"].to_numpy()
        if group["low"][0] != group["high"][0] and part.min() == part.max():
            return pa.table([names[:0], names[:0], pa.array([], pa.int64())], names=["a", "b", "links"])  # the other block is empty
        linked = links_between(pa.concat_arrays(group["tokens"].chunks), part, similarity)
        first = np.full(len(part), -1)
        for k in np.flatnonzero(linked.any(axis=1)):
            if first[k] < 0:
                reached, wider = np.zeros(len(part), bool), linked[k]
                while (wider & ~reached).any():
                    reached, wider = reached | wider, linked[wider & ~reached].any(axis=0)
                first[reached] = k
        some = np.flatnonzero(first >= 0)
        return pa.table([names.take(pa.array(some)), names.take(pa.array(first[some])), pa.array(linked.sum(axis=1)[some], pa.int64())], names=["a", "b", "links"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("crowd", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}, links bigint").unionByName(linked)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of SIMILARITY or more; words count without case and
    punctuation, and a text of under five words is one shingle. A class holds
    all documents that links connect; class_id is its smallest doc_id.
    n_links counts the other documents with the same set, and the different
    sets found similar. Missing and empty texts are never linked, and rows
    without an id have no class. Repeated rows come back as often as given.
    """
    sketches = stored(sketched(docs, runs_needed()), "near-duplicates")
    distinct = sketches.where("doc_id is not null and same is not null").groupBy("same").agg(
        F.min_by(F.struct("size", "leaves"), "doc_id").alias("set"), F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies"))
    distinct = stored(distinct.select("same", "doc_id", "copies", "set.*"), "near-duplicates")
    pairs, crowds = candidates(distinct, docs)
    sets = token_sets(docs, pairs, crowds)
    links = linked_pairs(pairs, sets).withColumn("links", F.lit(1).cast("long"))
    crowded = stored(linked_crowds(sets), "near-duplicates")
    links = stored(links, "near-duplicates")
    ends = links.select(F.col("a").alias("doc_id"), "links").union(links.select("b", "links")).union(crowded.select("a", "links"))
    degrees = ends.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = connected_components(links.union(crowded).select("a", "b")).withColumnsRenamed({"node": "doc_id"})
    texts = (
        distinct.select("same", "doc_id", "copies").join(degrees, "doc_id", "left").join(classes, "doc_id", "left")
        .select("same", F.coalesce("component", "doc_id").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return sketches.select("doc_id", "same").join(texts, "same", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
