"""Score the toxicity of documents with averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a document the
mean of its words, and a linear softmax reads the label off that mean.
Embeddings and softmax are trained together, in numpy.  Words that were
never seen, such as new spellings and endings of an insult, take their
vector from the n-grams that they share with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import cut_lineage
from velocast.llm.documents import id_and_text, read_documents, real_id, small_slices
from velocast.llm.word_hashes import Words, mix
from velocast.llm.words import letter_words
from velocast.sources.tables import read_table


#: Bytes of text whose words a scorer holds at a time; as separate strings they take some ten times as much.
SLICE_BYTES = 500_000


@dataclass(frozen=True)
class SubwordModel:
    """What scoring needs: the toxic minus the clean logit of each n-gram bucket, and the bias.

    As the softmax is linear, the mean of these numbers over a text equals
    the logit of the mean vector.
    """

    logits: np.ndarray
    known: np.ndarray
    bias: float

    def word_logits(self, words: list[str]) -> np.ndarray:
        """The mean over the known n-grams of each word, or 0 if it has none."""
        gram, word = subwords(words, len(self.logits))
        found = self.known[gram]
        sums = np.bincount(word[found], self.logits[gram[found]], len(words))
        return sums / np.maximum(1, np.bincount(word[found], minlength=len(words)))

    def score(self, word_logits: np.ndarray) -> float:
        logit = self.bias + (float(word_logits.mean()) if len(word_logits) else 0.0)
        return float(1.0 / (1.0 + np.exp(-np.clip(logit, -50, 50))))


class Scorer:
    """Scores whole texts and remembers up to about ``max_words`` words that it has met."""

    def __init__(self, model: SubwordModel, max_words: int = 500_000) -> None:
        self._model = model
        self._max_words = max_words
        self._values: dict[str, float] = {}

    def of(self, texts: pa.StringArray) -> np.ndarray:
        """One score per text; a null text counts as empty."""
        scores = []
        whole = pa.record_batch([pa.compute.fill_null(texts, "")], ["text"])
        for part in small_slices(iter([whole]), SLICE_BYTES):
            words = [letter_words(t) for t in part.column("text").to_pylist()]
            if len(self._values) > self._max_words:
                self._values.clear()
            new = list({w for own in words for w in own} - self._values.keys())
            self._values.update(zip(new, self._model.word_logits(new).tolist()))
            for own in words:
                scores.append(self._model.score(np.fromiter(map(self._values.__getitem__, own), np.float64, len(own))))
        return np.array(scores)


def subwords(words: list[str], buckets: int, shortest: int = 3, longest: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of their character n-grams, with marks for their two ends, and which word each is of.

    They are in the order of the words.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, marked)])
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    places = (np.arange(len(codes)) - bounds[owner]).astype(np.uint64)
    hashes = [np.add.reduceat(mix(codes + (places << np.uint64(32))), bounds[:-1])]
    owners = [np.arange(len(words))]
    characters = Words(mix(codes), bounds)
    for n in range(shortest, longest + 1):
        grams, inside = characters.shingles(n)
        hashes.append(grams[inside])
        owners.append(owner[: len(grams)][inside])
    word = np.concatenate(owners)
    order = np.argsort(word, kind="stable")
    return (np.concatenate(hashes)[order] % np.uint64(buckets)).astype(np.int64), word[order]


def _sums(rows: np.ndarray, source: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """Add entry ``source[i]`` of each row to entry ``target[i]`` of the result's row."""
    return np.stack([np.bincount(target, row[source], size) for row in rows])


def _adam_step(
    weights: np.ndarray, slope: np.ndarray, first: np.ndarray, second: np.ndarray, scratch: np.ndarray,
    rate: float, second_scale: float, damping: float,
) -> None:
    """Update weights and both moments in place; ``scratch`` saves allocating large arrays at every step."""
    np.subtract(slope, first, out=scratch)
    scratch *= 0.1
    first += scratch
    np.multiply(slope, slope, out=scratch)
    scratch -= second
    scratch *= 0.01
    second += scratch
    np.divide(second, second_scale, out=scratch)
    np.sqrt(scratch, out=scratch)
    scratch += damping
    np.divide(first, scratch, out=scratch)
    scratch *= rate
    weights -= scratch


@dataclass(frozen=True)
class _Grams:
    """The n-grams of all words, one after the other, and where each word's begin (one entry more than words)."""

    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_words(cls, words: list[str], buckets: int, at_once: int = 10_000) -> _Grams:
        """Made for ``at_once`` words at a time, as hashing needs many times the memory of its result."""
        grams, sizes = [], [np.zeros(1, np.int64)]
        for k in range(0, len(words), at_once):
            part = words[k : k + at_once]
            gram, word = subwords(part, buckets)
            grams.append(gram.astype(np.int32))
            sizes.append(np.bincount(word, minlength=len(part)))
        return cls(np.concatenate(grams), np.cumsum(np.concatenate(sizes)))

    def only(self, known: np.ndarray) -> _Grams:
        """Without the n-grams that are not known; the others are numbered anew."""
        found = known[self.grams]
        before = np.concatenate([[0], np.cumsum(found)])
        return _Grams((np.cumsum(known) - 1).astype(np.int32)[self.grams[found]], before[self.bounds])

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of the given words in order, and how many each word has."""
        starts = self.bounds[words]
        sizes = self.bounds[words + 1] - starts
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.grams[places], sizes


class _Batch:
    """Documents of one training step: text -> distinct words -> n-grams.  What sizes tell is left to the step."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, grams: _Grams) -> None:
        words, word = np.unique(np.concatenate(texts), return_inverse=True)
        self.word = word.astype(np.int32)
        self.gram, self.gram_sizes = grams.of(words)
        self.labels = labels
        self.sizes = np.array([len(t) for t in texts])


def train(
    texts: list[str],
    labels: list[int],
    buckets: int = 1 << 17,
    width: int = 4,
    epochs: int = 20,
    batch: int = 256,
    least_documents: int = 5,
    damping: float = 1e-4,
    prior: float = 60.0,
    gain: float = 20.0,
    seed: int = 0,
) -> SubwordModel:
    """Fit n-gram embeddings and the softmax jointly with Adam; n-grams of few documents are left out.

    ``prior`` documents of average toxicity are added to each n-gram's count
    when the embeddings get their start, scaled by ``gain``.  ``damping``
    keeps steps small for n-grams that hardly change the loss.  Without any
    text the model scores everything at even odds.
    """
    places: dict[str, int] = {}
    words = [np.array([places.setdefault(w, len(places)) for w in letter_words(t)], np.int32) for t in texts]
    used = [i for i, w in enumerate(words) if len(w)]
    if not used:
        return SubwordModel(np.zeros(buckets, np.float32), np.zeros(buckets, bool), 0.0)
    every = _Grams.of_words(list(places), buckets)
    target = np.array(labels)
    seen = np.zeros((2, buckets), np.int64)
    for i in used:
        own, _ = every.of(np.unique(words[i]))
        seen[target[i]] += np.bincount(own, minlength=buckets) > 0
    known = seen.sum(0) >= least_documents
    every = every.only(known)
    seen = seen[:, known]
    rng = np.random.default_rng(seed)
    order = rng.permutation(used)
    batches = [
        _Batch([words[i] for i in order[k : k + batch]], target[order[k : k + batch]], every)
        for k in range(0, len(order), batch)
    ]
    # Start the first coordinate from how much likelier a toxic text has the n-gram, drawn to zero for rare ones.
    rate_toxic = (target[used].sum() + 1) / (len(used) + 2)
    lift = np.log((seen[1] + prior * rate_toxic) / (seen[0] + prior * (1 - rate_toxic)) * (1 - rate_toxic) / rate_toxic)
    grams = rng.normal(0, 0.1, (width, len(lift)))
    grams[0] = gain * lift * np.abs(lift)
    softmax = rng.normal(0, 0.1, (width, 2))
    softmax[0] = -1, 1
    bias = np.array([0, np.log(rate_toxic / (1 - rate_toxic))])
    parts = [grams, softmax, bias]
    first, second, scratch = ([np.zeros_like(p) for p in parts] for _ in range(3))
    step = 0
    for epoch in range(epochs):
        rate = 0.3 * (1 - epoch / epochs)
        for b in batches:
            step += 1
            gram, gram_word = b.gram.astype(np.intp), np.repeat(np.arange(len(b.gram_sizes)), b.gram_sizes)
            word, doc = b.word.astype(np.intp), np.repeat(np.arange(len(b.sizes)), b.sizes)
            word_sizes = np.maximum(1, b.gram_sizes)
            vectors = _sums(grams, gram, gram_word, len(word_sizes)) / word_sizes
            hidden = _sums(vectors, word, doc, len(b.sizes)) / b.sizes
            logits = hidden.T @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(b.labels)), b.labels] -= 1
            error /= len(b.labels)
            to_word = _sums(softmax @ error.T / b.sizes, doc, word, len(word_sizes)) / word_sizes
            slopes = [_sums(to_word, gram_word, gram, grams.shape[1]), hidden @ error, error.sum(0)]
            for p, g, m, v, t in zip(parts, slopes, first, second, scratch):
                _adam_step(p, g, m, v, t, rate / (1 - 0.9**step), 1 - 0.99**step, damping)
    logits = np.zeros(buckets, np.float32)
    logits[known] = (softmax[:, 1] - softmax[:, 0]) @ grams
    return SubwordModel(logits, known, float(bias[1] - bias[0]))


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int = 6000, usual_chars: int = 1200) -> DataFrame:
    """About ``max_rows`` labelled texts of any length at most: ``text, toxic``.

    A text of more than ``usual_chars`` characters is taken the less often, the
    longer it is, so long texts add no more characters to the sample than usual
    ones.  This bounds what the trainer holds in memory.  Rows are taken by a
    hash of their id, so the same table gives the same sample.  The choice is
    made on ids and weights alone; texts are then read in place for the ids
    taken, and never shuffled.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = id_and_text(documents).where("text != ''").withColumn("weight", F.least(F.lit(1.0), usual_chars / F.length("text")))
    weights = cut_lineage(rows.select("doc_id", "weight").join(marked, "doc_id"))
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    taken = place < F.col("weight") * (max_rows / total)
    ids = weights.where(taken).select("doc_id", "toxic").distinct()
    return rows.where(taken).join(F.broadcast(ids), "doc_id").select("text", "toxic")


def score_documents(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id, score`` for every whole text; scores depend on the text alone.

    An empty or null text gets the score of the bias.  Repeated rows are
    scored each, and a null ``doc_id`` stays null.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = pa.array(scorer.of(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return id_and_text(documents).mapInArrow(score, "doc_id long, score double").withColumn("doc_id", real_id())


def without_toxic(documents: DataFrame, model: SubwordModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores below ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scorer.of(batch.column("text")) < threshold, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(column: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a row is kept for evaluation; a row without an id is."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == part, F.lit(True))


def fit(documents: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train on the labelled documents that are not held out."""
    rows = labelled_sample(documents, labels.where(~held_out())).toPandas()
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    documents = read_documents(spark, data_dir)
    model = fit(documents, read_table(spark, data_dir, "labels"))
    return score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
