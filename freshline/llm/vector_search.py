"""Approximate nearest neighbours by cosine, from one navigable small-world graph per shard.

Vectors are dealt over shards at random. A task builds the graph of its shard, then
lets the queries stream past it; the shards' nearest ones are merged by score. A
graph is a few flat arrays: every layer holds the first so many vectors of the
shard, each with `LINKS` chosen neighbours (near ones in different directions) and
the `LINKS` nearest of those that chose it. A search walks the layers from the
smallest one down, for many queries at once, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.sources.tables import read_table

#: Vectors in a shard, at most. A walk through a larger graph would have to keep more in view to find as much.
SHARD_VECTORS = 8192
#: Links of either kind of a vector in a layer; each layer has about one vector in LINKS of the one below.
LINKS = 16
#: Nearest vectors that a vector chooses its links from, and vectors kept in view during a search.
CANDIDATES, SEARCH_BEAM = 40, 40
#: Vectors linked or looked up at once.
BATCH = 1024


class Layer(NamedTuple):
    """Links of the vectors of a layer, by position; -1 stands for none. A last row without links stands for position -1."""

    chosen: np.ndarray
    later: np.ndarray


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, shard_vectors: int = SHARD_VECTORS, beam: int = SEARCH_BEAM) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank (from 1), vec_id, score (the cosine, in double precision).

    `vectors` has vec_id and embedding; `is_query` chooses the rows to search for
    among all rows. Ties go to the smaller vec_id, and of many equal vectors the ones
    with the smallest ids are found. A query with fewer than k other vectors gets them
    all. Vectors that are null, zero, or hold a null or non-finite value take no part,
    nor do rows without vec_id; vectors of different lengths do not meet. Repeated rows
    are found once for each row. Other columns are ignored. An empty table gives no rows.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    given = given.where("vec_id is not null").where(usable)
    shards = -(-given.count() // shard_vectors) or 1
    stored = given.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "embedding")
    asked = given.where("is_query").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "is_query", "vec_id", "embedding")
    rows = stored.unionByName(asked).withColumn("length", F.size("embedding"))
    # In each shard the vectors come first, then the queries.
    ordered = rows.repartition(shards, "length", "shard").sortWithinPartitions("length", "shard", "is_query", "vec_id")
    search = lambda batches: _search_shards(batches, k, beam)
    found = ordered.mapInArrow(search, "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    """Index each shard's vectors as they come, then answer the queries that follow them."""
    shard, waiting, index = None, [], None
    for batch in batches:
        number, is_query, ids, length = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1, 2, 4))
        flat = batch.column(3).flatten().to_numpy(zero_copy_only=False)
        begins = np.append(0, np.cumsum(length))
        changes = np.flatnonzero((np.diff(number) != 0) | (np.diff(is_query.astype(np.int8)) != 0) | (np.diff(length) != 0)) + 1
        for start, stop in zip(np.append(0, changes), np.append(changes, len(ids))):
            if start == stop:
                continue
            rows = flat[begins[start]:begins[stop]].reshape(stop - start, length[start])
            if (number[start], length[start]) != shard:
                shard, waiting, index = (number[start], length[start]), [], None
            if not is_query[start]:
                waiting.append((ids[start:stop], rows))
                continue
            if waiting:
                index, waiting = ShardIndex(*map(np.concatenate, zip(*waiting)), k), []
            if index:
                yield index.nearest(ids[start:stop], rows, k, beam)


class ShardIndex:
    """The vectors of a shard and their graph. Equal vectors are one node that knows their smallest ids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        order = np.lexsort((ids, *rows.T[:1])) if len(rows) else np.zeros(0, int)
        _, first, node = np.unique(np.ascontiguousarray(rows[order]).view(f"V{rows.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        # Nodes come in random order, so that each layer is a sample of the one below.
        shuffled = np.random.default_rng(0).permutation(len(first))
        node = np.argsort(shuffled)[node]
        by_node = np.lexsort((ids[order], node))
        node, ids = node[by_node], ids[order][by_node]
        place = np.arange(len(node)) - np.searchsorted(node, node)
        # One more than k, as a query may itself be among them.
        self.ids = np.full((len(first), min(k + 1, place.max() + 1)), -1)
        self.holds = np.zeros(self.ids.shape, bool)
        kept = place <= k
        self.ids[node[kept], place[kept]], self.holds[node[kept], place[kept]] = ids[kept], True
        self.rows = rows[order][first[shuffled]]
        self.norms = np.sqrt((self.rows ** 2).sum(1))
        self.units = (self.rows / self.norms[:, None]).astype(np.float32)
        self.layers = build_layers(self.units)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pa.RecordBatch:
        norms = np.sqrt((queries ** 2).sum(1))
        nodes, _ = search_layers(self.units, self.layers, (queries / norms[:, None]).astype(np.float32), max(beam, 2 * k))
        # The best ones by single precision, scored anew in double precision.
        nodes = nodes[:, :4 * k + 4]
        scores = np.stack([(self.rows[column] * queries).sum(1) / (self.norms[column] * norms) for column in nodes.T], 1)
        ids = self.ids[nodes]
        valid = (nodes >= 0)[:, :, None] & self.holds[nodes] & (ids != query_ids[:, None, None])
        scores = np.where(valid, scores[:, :, None], -np.inf).reshape(len(nodes), -1)
        ids = ids.reshape(len(nodes), -1)
        best = np.lexsort((ids, -scores))[:, :k]
        scores, ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        found = scores > -np.inf
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, found.sum(1))), pa.array(ids[found]), pa.array(scores[found])], names=["query_id", "vec_id", "score"])


def build_layers(units: np.ndarray) -> list[Layer]:
    """The layers of a graph, from the smallest one down to the one of all vectors."""
    sizes = [len(units)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    return [_linked(units[:size]) for size in reversed(sizes)]


def _linked(units: np.ndarray) -> Layer:
    """Link the vectors of one layer. A shard is small, so their nearest ones come from products of whole blocks."""
    size, near = len(units), min(CANDIDATES, len(units) - 1)
    chosen, edges = np.full((size + 1, LINKS), -1, np.int32), [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))]
    for start in range(0, size if near else 0, BATCH):
        scores = units[start:start + BATCH] @ units.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        ids = np.argpartition(scores, size - near, 1)[:, size - near:]
        scores = np.take_along_axis(scores, ids, 1)
        order = np.argsort(-scores, 1)
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        taken = _spread_out(units, ids, scores)
        chosen[start:start + len(ids)] = _packed(ids, taken)
        source, column = np.nonzero(taken)
        edges.append((ids[source, column], source + start, scores[source, column]))
    # Each vector also links to the nearest of those that chose it.
    target, source, scores = map(np.concatenate, zip(*edges))
    order = np.lexsort((-scores, target))
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    later = np.full((size + 1, LINKS), -1, np.int32)
    later[target[place < LINKS], place[place < LINKS]] = source[place < LINKS]
    return Layer(chosen, later)


def _packed(ids: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen ids of each row, moved to its front, -1 behind them."""
    first = np.argsort(~chosen, 1, kind="stable")[:, :LINKS]
    return np.pad(np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(ids, first, 1), -1), ((0, 0), (0, LINKS - first.shape[1])), constant_values=-1)


def _spread_out(units: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Up to LINKS candidates of each row: first those nearer to it than to a better one already taken, then the nearest others."""
    near = units[ids]
    between = near @ near.transpose(0, 2, 1)
    valid = ids >= 0
    taken = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        hidden = (taken & (between[:, c] > scores[:, c, None])).any(1)
        taken[:, c] = valid[:, c] & ~hidden & (taken.sum(1) < LINKS)
    others = valid & ~taken
    return taken | (others & (np.cumsum(others, 1) <= LINKS - taken.sum(1, keepdims=True)))


def search_layers(units: np.ndarray, layers: list[Layer], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of the vectors found nearest to each query, best first, -1 where there are fewer."""
    found = []
    for start in range(0, len(queries), BATCH):
        asked = queries[start:start + BATCH]
        ids = np.zeros((len(asked), 1), np.int64)
        for layer in layers:
            ids, scores = _walk(units, layer, asked, ids[:, :1], beam if layer is layers[-1] else 4)
        found.append((ids, scores))
    return tuple(map(np.concatenate, zip(*found)))


def _walk(units: np.ndarray, layer: Layer, queries: np.ndarray, entry: np.ndarray, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Follow links from the entry for all queries together, always from the nearest vectors not yet followed."""
    n, size = len(queries), len(layer.chosen) - 1
    ids, scores, followed = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32), np.zeros((n, beam), bool)
    ids[:, 0], scores[:, 0] = entry[:, 0], (units[entry[:, 0]] * queries).sum(1)
    marks = np.zeros((n, size + 1), np.uint8)
    marks[:, size] = 255
    marks[np.arange(n), entry[:, 0]] = 255
    at_once = min(at_once, beam)
    active = np.arange(n)
    while True:
        ahead = np.where(followed[active], -np.inf, scores[active])
        going = ahead.max(1) > -np.inf
        active, ahead = active[going], ahead[going]
        if not len(active):
            break
        next_ones = np.argpartition(-ahead, at_once - 1, 1)[:, :at_once]
        open_ = np.take_along_axis(ahead, next_ones, 1) > -np.inf
        followed[active[:, None], next_ones] = True
        here = np.where(open_, ids[active[:, None], next_ones], size)
        linked = np.concatenate([layer.chosen[here], layer.later[here]], 2).reshape(len(active), -1)
        linked = np.where(linked < 0, size, linked)
        # Two of them may lead to the same vector; the mark tells which link came last.
        label = np.arange(1, linked.shape[1] + 1, dtype=np.uint8)
        rows = active[:, None]
        unseen = marks[rows, linked] == 0
        r, c = np.nonzero(unseen)
        marks[active[r], linked[r, c]] = label[c]
        once = marks[active[r], linked[r, c]] == label[c]
        r, c = r[once], c[once]
        new_scores = np.full(linked.shape, -np.inf, np.float32)
        new_scores[r, c] = np.einsum("ij,ij->i", units[linked[r, c]], queries[active[r]])
        every = np.hstack([scores[active], new_scores])
        best = np.argpartition(-every, beam - 1, 1)[:, :beam]
        scores[active] = np.take_along_axis(every, best, 1)
        ids[active] = np.take_along_axis(np.hstack([ids[active], linked]), best, 1)
        followed[active] = np.take_along_axis(np.hstack([followed[active], np.zeros(linked.shape, bool)]), best, 1)
    order = np.argsort(-scores, 1)
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    return np.where(scores > -np.inf, ids, -1), scores


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
