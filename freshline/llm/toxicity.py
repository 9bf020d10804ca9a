"""Toxic texts: a small convolutional classifier over hashed word embeddings, written in numpy.

A word's embedding says how much likelier the labelled texts with it are toxic.
Filters of several widths slide over a text's word embeddings; each keeps its
largest response in the whole text, and a linear layer turns these into a
score. A threshold for each language, told from the text's own function words,
is fitted on labelled texts that the filters were not trained on.

All labelled texts are learnt from. Tasks count their words, and in every round each
task trains the same filters on its own texts; the mean of the results starts the next round.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.llm.hashing import word_hashes
from freshline.llm.quality import COMMON_WORDS
from freshline.operators.joins import bounded_broadcast
from freshline.sources.storage import written_once
from freshline.sources.tables import read_table

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 20, 12, 8, (1, 2, 3)
#: Words in fewer labelled texts have no embedding of their own.
MIN_TEXTS = 3
#: Texts by which the share of toxic texts with a word is drawn to that of all texts; rare words tell little.
SMOOTHING = 50
ROUNDS, BATCH, RATE, SEED = 6, 32, 0.01, 7
#: One in CALIBRATE labelled texts sets thresholds instead of training filters.
CALIBRATE = 5
#: A language with fewer calibration texts of either class takes the threshold fitted on all of them.
MIN_CALIBRATION = 5
#: Clean texts are far more than toxic ones: the share of them called toxic weighs so much more than the share of toxic texts missed.
CLEAN_WEIGHT = 4
#: Thresholds are fitted on logits rounded to this many places, so that texts can be counted by logit.
LOGIT_PLACES = 2
#: Words scored at once.
STRETCH = 32_768
LANGUAGES = list(COMMON_WORDS)


def buckets(text: str | None) -> np.ndarray:
    """A text's words as buckets; 0 is kept for the space between texts."""
    return (word_hashes(text) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32)


def _languages() -> np.ndarray:
    """1 + language of each bucket that holds a function word of one language only."""
    table, shared = np.zeros(BUCKETS, np.uint8), set()
    for k, words in enumerate(COMMON_WORDS.values()):
        for bucket in buckets(words).tolist():
            if table[bucket] not in (0, k + 1):
                shared.add(bucket)
            table[bucket] = k + 1
    table[list(shared)] = 0
    return table


LANGUAGE_OF = _languages()


def language(words: np.ndarray) -> int:
    """The language with most function words in a text; the first one where there are none."""
    return int(np.bincount(LANGUAGE_OF[words], minlength=len(LANGUAGES) + 1)[1:].argmax())


class Classifier:
    def __init__(self, seed: int = SEED):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.rows = np.zeros(BUCKETS, np.int32)  # the embedding of each bucket; 0 stands for all unknown words
        self.embeddings = np.zeros((1, DIMENSIONS), np.float32)
        self.filters = [normal(width, DIMENSIONS, FILTERS, scale=0.3) for width in WIDTHS]
        self.weights = normal(len(WIDTHS) * FILTERS, scale=0.3)
        self.bias = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(LANGUAGES), np.float32)

    def responses(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width: the embedding numbers of all texts with gaps between, every text's first place, and the responses at all places."""
        gap = np.zeros(max(WIDTHS), np.int32)
        words = self.rows[np.concatenate([part for text in texts for part in (text, gap)] + [gap])]
        starts = np.cumsum([0, *(len(text) + len(gap) for text in texts)])
        embedded = self.embeddings[words]
        n = int(starts[-1])
        for filters in self.filters:
            out = embedded[:n] @ filters[0]
            for k in range(1, len(filters)):
                out += embedded[k:n + k] @ filters[k]
            yield words, starts, out

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        pooled = [np.stack([out[a:b].max(axis=0) for a, b in zip(starts, starts[1:])]) for _, starts, out in self.responses(texts)]
        return np.maximum(np.hstack(pooled), 0) @ self.weights + self.bias

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss, in the order of `parameters`. Only the places of the largest responses matter."""
        places, pooled = [], []
        for words, starts, out in self.responses(texts):
            at = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
            places.append(at)
            pooled.append(np.take_along_axis(out, at, axis=0))
        hidden = np.hstack(pooled)
        error = (1 / (1 + np.exp(-(np.maximum(hidden, 0) @ self.weights + self.bias))) - labels) * importance / len(labels)
        back = (error[:, None] * self.weights * (hidden > 0)).astype(np.float32)
        filters = []
        for k, (weights, at) in enumerate(zip(self.filters, places)):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            filters.append(np.stack([np.einsum("tfd,tf->df", self.embeddings[words[at + shift]], part) for shift in range(len(weights))]))
        return [*filters, (error @ np.maximum(hidden, 0)).astype(np.float32), np.array([error.sum()], np.float32)]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def know(self, words: np.ndarray, counts: np.ndarray, texts: np.ndarray) -> None:
        """Give words an embedding, one dimension of which says how much likelier their texts are toxic.

        `counts` has the clean and the toxic texts with each word, `texts` all clean and toxic ones.
        """
        self.rows[words] = np.arange(1, len(words) + 1)
        # As if each word were in SMOOTHING further texts, toxic ones as often as among all.
        clean, toxic = (np.log(counts[label] / texts[label] + SMOOTHING / texts.sum()) for label in (0, 1))
        random = np.random.default_rng(SEED)
        self.embeddings = np.vstack([np.zeros((1, DIMENSIONS)), random.normal(0, 0.1, (len(words), DIMENSIONS))]).astype(np.float32)
        self.embeddings[1:, 0] = np.clip(toxic - clean, -3, 3) / 3

    def train(self, batches: Iterable[tuple[list[np.ndarray], np.ndarray]], importance: np.ndarray) -> int:
        """Improve the parameters by Adam over batches of texts and labels (0 or 1), once; returns the number of texts."""
        means, squares = ([np.zeros_like(p) for p in self.parameters] for _ in range(2))
        random, step, seen = np.random.default_rng(SEED), 0, 0
        for texts, labels in batches:
            seen += len(texts)
            for part in np.array_split(random.permutation(len(texts)), max(1, len(texts) // BATCH)):
                step += 1
                gradients = self._gradients([texts[k] for k in part], labels[part], importance[labels[part]])
                for value, gradient, mean, square in zip(self.parameters, gradients, means, squares):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        return seen

    def calibrate(self, spoken: np.ndarray, logits: np.ndarray, counts: np.ndarray) -> None:
        """For each language, the middle of the widest gap between logits at which fewest labels are missed.

        `counts` has the clean and the toxic texts of each pair of language and logit.
        """
        for k in range(len(LANGUAGES)):
            own = spoken == k if counts[:, spoken == k].sum(axis=1).min() >= MIN_CALIBRATION else np.ones(len(spoken), bool)
            values, places = np.unique(logits[own], return_inverse=True)
            clean, toxic = (np.bincount(places, counts[label, own], len(values)).astype(np.int64) for label in (0, 1))
            missed = np.cumsum(toxic)[:-1] * clean.sum() + CLEAN_WEIGHT * (clean.sum() - np.cumsum(clean)[:-1]) * toxic.sum()
            gaps = np.diff(values)
            if len(gaps):
                best = np.flatnonzero(missed == missed.min())
                cut = best[gaps[best].argmax()]
                self.thresholds[k] = (values[cut] + values[cut + 1]) / 2

    def in_stretches(self, texts: list[np.ndarray]) -> np.ndarray:
        """Logits of many texts; a very long one is scored in overlapping stretches, of which the largest responses count."""
        out, held, size = [], [], 0
        for words in texts:
            if len(words) > STRETCH:
                if held:
                    out.append(self.logits(held))
                out.append(self._long(words))
                held, size = [], 0
                continue
            if held and size + len(words) > STRETCH:
                out.append(self.logits(held))
                held, size = [], 0
            held.append(words)
            size += len(words)
        if held:
            out.append(self.logits(held))
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def _long(self, words: np.ndarray) -> np.ndarray:
        parts = [words[a:a + STRETCH + max(WIDTHS) - 1] for a in range(0, len(words), STRETCH)]
        pooled = [np.hstack([out.max(axis=0) for _, _, out in self.responses([part])]) for part in parts]
        return np.maximum(np.max(pooled, axis=0), 0) @ self.weights + self.bias

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """0 to 1; 0.5 is the threshold of the text's language."""
        shifted = self.in_stretches(texts) - self.thresholds[[language(words) for words in texts]]
        return 1 / (1 + np.exp(-np.clip(shifted.astype(np.float64), -500, 500)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy on: a fifth of all, by the checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def _labelled(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed words and label of each text of a batch with columns words and toxic."""
    words, ends = batch.column("words").flatten().to_numpy(), np.cumsum(batch.column("words").value_lengths().to_numpy())
    return np.split(words, ends[:-1]), batch.column("toxic").to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for words, label in zip(*_labelled(batch)):
            counts[label, np.unique(words)] += 1
    found = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(found, len(found) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], names=["word", "clean", "toxic"])


def trained(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on every labelled text that is not held out.

    The driver gets counts by word and by logit and each task's filters, never texts.
    Without labels of both classes every score is the same.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([buckets(text.as_py()) for text in batch.column(0)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], names=["words", "toxic", "calibrates"])

    texts = docs.select("doc_id", "text").join(bounded_broadcast(usable), "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATE)) == 0).alias("calibrates"))
    texts = written_once(texts.mapInArrow(hashed, "words array<int>, toxic int, calibrates boolean"), "labelled_texts")
    train, model = texts.where("not calibrates").select("words", "toxic"), Classifier()
    sizes = np.zeros(2, np.int64)
    for row in train.groupBy("toxic").count().collect():
        sizes[row["toxic"]] = row["count"]
    if not sizes.all():
        return model
    known = (
        train.mapInArrow(_count_words, "word long, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(f"word > 0 and clean + toxic >= {MIN_TEXTS}").toArrow().sort_by("word")
    )
    model.know(known["word"].to_numpy(), np.stack([known["clean"].to_numpy(), known["toxic"].to_numpy()]), sizes)
    _train_in_rounds(model, train, sizes.sum() / 2 / sizes)  # both classes weigh the same
    _calibrate(model, texts.where("calibrates").select("words", "toxic"))
    return model


def _train_in_rounds(model: Classifier, texts: DataFrame, importance: np.ndarray) -> None:
    for _ in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            if seen := own.train(map(_labelled, batches), importance):
                values = pa.array([np.concatenate([p.ravel() for p in own.parameters])], pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array([seen]), values], names=["texts", "parameters"])

        results = texts.mapInArrow(improve, "texts long, parameters array<float>").toArrow()
        mean = np.average(np.stack([np.asarray(row.values) for row in results["parameters"]]), axis=0, weights=results["texts"].to_numpy())
        ends = np.cumsum([p.size for p in model.parameters])
        for value, part in zip(model.parameters, np.split(mean, ends[:-1])):
            value[...] = part.reshape(value.shape)
        shared.unpersist()


def _calibrate(model: Classifier, texts: DataFrame) -> None:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, labels = _labelled(batch)
            logits = np.round(shared.value.in_stretches(words).astype(np.float64), LOGIT_PLACES)
            yield pa.RecordBatch.from_arrays([pa.array([language(w) for w in words], pa.int32()), pa.array(logits), pa.array(labels)], names=["language", "logit", "toxic"])

    counted = texts.mapInArrow(judge, "language int, logit double, toxic int").groupBy("language", "logit").agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow()
    if len(counted):
        model.calibrate(counted["language"].to_numpy(), counted["logit"].to_numpy(), np.stack([counted["clean"].to_numpy(), counted["toxic"].to_numpy()]))


def scored(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id, held_out, score and predicted of every document, from nothing but its text.

    Missing texts count as empty; they too have a score. Repeated rows come back as often as given.
    """
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                values = model.value.scores([buckets(text.as_py()) for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return scored(docs, trained(docs, read_table(spark, base_dir, "labels")))
