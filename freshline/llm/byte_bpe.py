"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Texts are turned into word numbers, and the distinct new words of a batch are
encoded together. An index lists, for every token that a merge can make, the
places where its two halves stand side by side; merges are applied in rank
order, and each touches only the places in the index and their direct
neighbours. Tokens and decoded bytes are then looked up by word number.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.sources.tables import read_table

SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Splits a text into words; merges never cross a word's ends.
WORD_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = regex.compile(WORD_PATTERN)

#: Stand for a word's end and for a merged half; no vocabulary has these ids.
WALL, GONE = (1 << 24) - 1, (1 << 24) - 2
NONE = -1
#: Words whose tokens are returned together, and words remembered by a worker from batch to batch.
STRETCH, REMEMBERED = 1_000_000, 500_000
#: New words over which merges are replayed at once; bounds the memory for their indexes.
TOGETHER = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a .tiktoken file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def distinct(places: np.ndarray) -> np.ndarray:
    """Sorted, each once; quicker than np.unique on short arrays."""
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])[:len(places)]]


class Encoder:
    """Encodes words by the ranks of a vocabulary in which every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pa.binary())
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.forget()
        # Every pair of neighbours (first << 24 | second) that merges, and the token it makes.
        pairs = np.array(sorted(
            (ranks[token[:cut]] << 24 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ) or [(GONE << 24, 0)])
        self.pairs, self.makes = pairs[:, 0], pairs[:, 1]
        # Tokens that can at once merge on at a lower rank than their own.
        self.leads_back = set()
        for half in (self.pairs >> 24, self.pairs & WALL):
            self.leads_back.update(half[self.makes < half].tolist())

    def forget(self) -> None:
        """Start anew with no known words. A new word gets the next free number when it is looked up."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.known = pa.array([], pa.list_(pa.int32()))  # the tokens of each word, by number

    def merged(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The tokens that neighbours merge into, NONE where they don't."""
        wanted = first << 24 | second
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.makes[at], NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words and how many each has, all merges applied over all words in rank order."""
        lengths = np.array([len(word) for word in words], np.int64)
        own = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(own)) + own + 1
        ids, word = np.full(len(own) + len(words) + 1, WALL), np.zeros(len(own) + len(words) + 1, np.int64)
        ids[at], word[at] = self.single[np.frombuffer(b"".join(words), np.uint8)], own
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        makes = np.append(self.merged(ids[:-1], ids[1:]), NONE)
        places: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def index(found: np.ndarray) -> None:
            """Enter places by the token that is made there."""
            tokens = makes[found]
            order = np.argsort(tokens, kind="stable")
            found, tokens = found[order], tokens[order]
            cuts = [0, *(np.flatnonzero(tokens[1:] != tokens[:-1]) + 1).tolist()] if len(tokens) else []
            for start, end in zip(cuts, [*cuts[1:], len(found)]):
                token = int(tokens[start])
                if token not in places:
                    places[token] = []
                    heapq.heappush(due, token)
                places[token].append(found[start:end])

        index(np.flatnonzero(makes != NONE))
        while due:
            merge = heapq.heappop(due)
            left = distinct(np.concatenate(places.pop(merge)))
            left = left[makes[left] == merge]  # elsewhere an earlier merge took one of the halves
            if merge in self.leads_back:  # then a word's next place waits until the lower rank is done
                now = np.diff(word[left], prepend=-1) != 0
            else:  # in a run like "aaaa", every second place
                begins = np.append(True, after[left[:-1]] != left[1:])[:len(left)]
                step = np.arange(len(left))
                now = (step - np.maximum.accumulate(np.where(begins, step, 0))) % 2 == 0
            left, rest = left[now], left[~now]
            right = after[left]
            beyond = after[right]
            ids[left], ids[right], makes[right] = merge, GONE, NONE
            after[left], before[beyond] = beyond, left
            near = distinct(np.concatenate((before[left], left)))
            makes[near] = self.merged(ids[near], ids[after[near]])
            index(near[makes[near] != NONE])
            index(rest[makes[rest] == merge])
        alive = ids < GONE
        return ids[alive], np.bincount(word[alive], minlength=len(words))

    def numbered(self, text: str | None) -> np.ndarray:
        """The word numbers of a text."""
        words = WORD.findall(text or "")
        return np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))

    def learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        new = len(self.numbers) - len(self.known)
        words = [word.encode("utf-8", "replace") for word in islice(reversed(self.numbers), new)][::-1]
        self.known = pa.concat_arrays([self.known, *(self.tokens_of(words[k:k + TOGETHER]) for k in range(0, new, TOGETHER))])

    def tokens_of(self, words: list[bytes]) -> pa.ListArray:
        whole = np.array([self.ranks.get(word, NONE) for word in words])  # a word that is a token needs no merges
        parts = whole == NONE
        merged, lengths = self.replay([word for word, split in zip(words, parts) if split])
        counts = np.ones(len(words), np.int32)
        counts[parts] = lengths
        from_parts, ids = np.repeat(parts, counts), np.empty(counts.sum(), np.int32)
        ids[from_parts], ids[~from_parts] = merged, whole[~parts]
        return lists(ids, counts)

    def ids(self, texts: list[np.ndarray]) -> pa.ListArray:
        """The token ids of each text, given as numbers of known words."""
        tokens = self.known.take(pa.array(np.concatenate([np.zeros(0, np.int32), *texts])))
        cuts = np.cumsum([0, *map(len, texts)])
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(cuts)), tokens.values)

    def encode(self, texts: Iterable[str | None]) -> Iterator[pa.ListArray]:
        """The token ids of the texts in order, in arrays for some texts each."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        numbered = [self.numbered(text) for text in texts]
        self.learn()
        return map(self.ids, stretches(numbered))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each text's token ids stand for."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b"")


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values, pa.int32()))


def stretches(texts: list[np.ndarray], words: int = STRETCH) -> Iterator[list[np.ndarray]]:
    """Consecutive texts of about `words` words in all; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > words:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


_ENCODERS: dict[int, Encoder] = {}


def _encoder(ranks: Broadcast) -> Encoder:
    """The worker's encoder; it outlives a task, and so do the words that it remembers."""
    key = hash(frozenset(ranks.value.items()))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks.value)
    return _ENCODERS[key]


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids (array<int>) and decoded (binary, the bytes that the ids stand for) of every document.

    A missing text counts as empty and has no ids. Other columns are ignored.
    The vocabulary (tens of thousands of short tokens) is read on the driver and
    sent to the tasks once, so executors need no copy of the file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            done = 0
            for ids in encoder.encode(text.as_py() for text in batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(ids)), ids, encoder.decode(ids)], names=["doc_id", "ids", "decoded"])
                done += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded binary")


def ranks_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the comma-joined ids and of the decoded bytes."""
    return encoded(docs, ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and fingerprints of every document under the multilingual vocabulary."""
    return token_digests(read_table(spark, base_dir, "documents"), ranks_file())
