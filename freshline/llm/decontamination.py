"""Benchmark decontamination: SimHash windows of items' stretches, checked by exact shingle similarity.

Every item is searched by several stretches of its words, so that a changed
passage leaves some of them as they were. Every run of words as long as a
stretch gets a 64-bit SimHash fingerprint. Fingerprints are cut into blocks,
and each stretch is filed in every block under all values close to its own, so
that no window within RADIUS bits of it is missed. Around windows found that
way, the text is compared with the whole item by weighted five-word shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.llm.hashing import SHINGLE_WORDS, shingles, word_hashes
from freshline.sources.tables import read_table

SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 1
#: Distance within which every fingerprint is found: some block then differs in at most BLOCK_RADIUS bits.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Neighbouring window sizes differ by this factor; a stretch has the largest that fits.
GROWTH = 1.2
#: Longest stretch; the counts of a window's words stay below 256.
LONGEST_WINDOW = 250
#: Words from which a change inside an item can leave it similar enough; shorter ones only change at their ends.
LONG_ITEM = 45
#: Items held by every task, about. Their index takes about a kilobyte for each stretch.
MAX_ITEMS = 200_000
#: Words fingerprinted at once.
STRETCH = 8_192


def window_size(words: int) -> int:
    """The largest window size of up to so many words; sizes grow by GROWTH from the length of a shingle."""
    size = SHINGLE_WORDS
    while (larger := max(size + 1, int(size * GROWTH))) <= min(words, LONGEST_WINDOW):
        size = larger
    return size


def stretches(words: int) -> tuple[int, list[int]]:
    """Size and first words of the stretches by which an item of so many words is searched.

    Long items are covered from start to end by stretches of up to a third of
    them: a passage whose change SIMILARITY allows is shorter than that and
    touches two at most. Short items have one, without the words at either end
    that may be changed or cut off.
    """
    if words < LONG_ITEM:
        edge = int((1 - SIMILARITY) * (words - SHINGLE_WORDS + 1) + 1e-9)
        size = window_size(words - 2 * edge)
        return size, [(words - size) // 2]
    size = window_size(words // 3)
    pieces = -(-words // size)
    return size, [k * (words - size) // (pieces - 1) for k in range(pieces)]


def ones(words: np.ndarray) -> np.ndarray:
    """For each bit, how many of the words before each position have it set, modulo 256.

    Adds eight counters at once as one 64-bit number, in groups of 128 words
    so that none of the eight overflows into the next.
    """
    groups = -(-len(words) // 128)
    bits = np.zeros((groups * 128, 64), np.uint8)
    bits[:len(words)] = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    within = np.cumsum(bits.view(np.uint64).reshape(groups, 128, 8), axis=1).view(np.uint8)
    within[1:] += np.cumsum(within[:-1, -1], axis=0, dtype=np.uint8)[:, None]
    total = np.zeros((len(words) + 1, 64), np.uint8)
    total[1:] = within.reshape(-1, 64)[:len(words)]
    return total


def fingerprints(total: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of every window of `size` words: each bit as most of its words have it."""
    return np.packbits((total[size:] - total[:-size] > size // 2).ravel()).view(np.uint64)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Jaccard similarity of shingles weighted by how often they occur."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class ItemIndex:
    """Stretches of benchmark items by window size and fingerprint block."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items = [(item_id, hashes) for item_id, text in items if len(hashes := word_hashes(text)) >= SHINGLE_WORDS]
        self.shingles = [Counter(shingles(hashes).tolist()) for _, hashes in self.items]
        near = [0, *(sum(1 << bit for bit in bits) for n in range(1, BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n))]
        self.sizes: dict[int, tuple] = {}
        by_size: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, hashes) in enumerate(self.items):
            size, firsts = stretches(len(hashes))
            by_size[size] += [(k, first) for first in firsts]
        for size, members in sorted(by_size.items()):
            prints = np.array([fingerprints(ones(self.items[k][1][first:first + size]), size)[0] for k, first in members], np.uint64)
            blocks = []
            for values in prints.view(np.uint16).reshape(-1, BLOCKS).T:
                filed = (values[:, None] ^ np.array(near, np.uint16)).ravel()
                order = np.argsort(filed, kind="stable")
                counts = np.bincount(filed, minlength=1 << BLOCK_BITS)
                blocks.append((counts > 0, np.append(0, np.cumsum(counts)), np.repeat(np.arange(len(members)), len(near))[order]))
            in_any = np.logical_or.reduce([filed for filed, _, _ in blocks])
            self.sizes[size] = (members, prints, blocks, in_any)

    def near(self, words: np.ndarray, starts: int) -> Iterator[tuple[int, int, int]]:
        """(start, item, first) of each window in the first `starts` positions within RADIUS of the item's stretch from word `first`."""
        total = ones(words)
        for size, (members, prints, blocks, in_any) in self.sizes.items():
            if len(words) < size:
                continue
            windows = fingerprints(total, size)[:starts]
            values = windows.view(np.uint16).reshape(-1, BLOCKS)
            likely = np.flatnonzero(in_any.take(values).view(np.uint32))  # four blocks of a window at once
            found = []
            for k, (filed, begins, entries) in enumerate(blocks):
                at = likely[filed[values[likely, k]]]
                value = values[at, k].astype(np.int64)
                first, counts = begins[value], begins[value + 1] - begins[value]
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                window, item = np.repeat(at, counts), entries[np.repeat(first, counts) + step]
                close = np.bitwise_count(windows[window] ^ prints[item]) <= RADIUS
                found.append(window[close] * len(members) + item[close])
            for code in np.unique(np.concatenate(found)).tolist():
                yield code // len(members), *members[code % len(members)]

    def matches(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, float]]:
        """(text, item_id, first word, similarity) of the best place of each item in each text."""
        if not self.items or not texts:
            return
        ends = np.cumsum([len(words) for words in texts])
        words = np.concatenate(texts)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for begin in range(0, len(words), STRETCH):
            places = set()
            for start, k, first in self.near(words[begin:begin + STRETCH + LONGEST_WINDOW], STRETCH):
                text = int(np.searchsorted(ends, begin + start, side="right"))
                places.add((text, k, int(begin + start - first)))
            for text, k, start in places:
                opens = int(ends[text]) - len(texts[text])
                window = words[max(start, opens):min(start + len(self.items[k][1]), ends[text])]
                if len(window) >= SHINGLE_WORDS:
                    alike = weighted_similarity(Counter(shingles(window).tolist()), self.shingles[k])
                    place = max(start, opens) - opens
                    if alike >= SIMILARITY and (alike, -place) > best.get((text, k), (0.0, 0)):
                        best[text, k] = alike, -place
        for (text, k), (alike, place) in sorted(best.items()):
            yield text, self.items[k][0], -place, alike


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word and similarity of every benchmark item that a document holds.

    One row per document and item, for its best place (the first of equals);
    documents without any have no row. Words count without case and
    punctuation. Missing texts hold nothing, and items of under five words have
    no shingle and match nothing. Repeated rows are reported as often as given.
    A benchmark of more than MAX_ITEMS items is searched for in parts.
    """
    # Each part of a larger benchmark is searched for on its own.
    parts = benchmark.count() // MAX_ITEMS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_contaminated_by(docs, benchmark.where(part == k)) for k in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _contaminated_by(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of one part of a benchmark, which every task holds as a whole."""
    rows = benchmark.select("item_id", "text").collect()
    items = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value)
        for batch in batches:
            found = list(index.matches([word_hashes(text.as_py()) for text in batch.column(1)]))
            if found:
                texts, ids, places, alike = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts)), pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(alike, pa.float64())],
                    names=["doc_id", "item_id", "first_word", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id bigint, first_word bigint, similarity double")


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
