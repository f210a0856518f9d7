"""Predict the language of documents word by word, with a backoff to character n-grams.

A known word counts by its log frequency in each language.  An unseen word
counts by its longest character n-grams that are known in any language; if
none is, shorter and shorter ones are tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.documents import id_and_text, read_documents, real_id
from velocast.llm.words import WordValues, letter_words
from velocast.operators.joins import join_small

UNDETERMINED = "und"
LONGEST = 5


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language (in alphabetical order) of words and of n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def evidence(self, word: str) -> np.ndarray:
        """Log probability of the word in each language, less the mean over the languages."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f"_{word}_"
        for n in range(LONGEST, 0, -1):
            found = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i : i + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], max_keys: int) -> dict[str, np.ndarray]:
    """The most frequent keys with smoothed log frequencies by language; at most ``max_keys`` reach the driver."""
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    by_language = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)) for x in languages]
    rows = (
        counts.groupBy(key).agg(F.sum("n").alias("n"), F.array(*by_language).alias("each"))
        .where(F.col("n") > 1).orderBy(F.desc("n"), key).limit(max_keys).collect()
    )
    if not rows:
        return {}
    each = np.array([r["each"] for r in rows], float)
    size = np.array([totals.get(x, 0) for x in languages], float)
    logs = np.log((each + 0.5) / (size + 0.5 * len(rows)))
    logs = (logs - logs.mean(1, keepdims=True)).astype(np.float32)
    return {r[key]: x for r, x in zip(rows, logs)}


def fit_languages(
    documents: DataFrame, max_documents: int = 20_000, max_words: int = 150_000, max_grams: int = 150_000
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``max_documents`` rows, spread evenly over the languages.

    Rows without text or language are left out.  The sample is taken by a
    hash of the text, so a table always gives the same model; words and
    n-grams are counted over the whole texts of the sample.
    """
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    shares = rows.sparkSession.createDataFrame(
        [(x, min(1.0, max_documents / len(languages) / n)) for x, n in sizes.items()], "lang string, share double"
    )
    sample = join_small(rows, shares, ["lang"]).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    words = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where(F.col("word") != "").groupBy("lang", "word").agg(F.count("*").alias("n"))
    ).persist()
    marked = F.concat(F.lit("_"), F.col("word"), F.lit("_"))
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(LONGEST)),
            lambda n: F.when(
                F.length(marked) >= n,
                F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: F.substring(marked, i, n)),
            ).otherwise(F.array().cast("array<string>")),
        )
    )
    gram_counts = words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = LanguageModel(
        languages,
        _log_frequencies(words, "word", languages, max_words),
        _log_frequencies(gram_counts, "gram", languages, max_grams),
    )
    words.unpersist()
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    A text that is null or has no letter, or any text under a model without
    languages, is ``und`` with score 0.  Equal evidence goes to the first
    language in the alphabet.
    """
    languages = model.languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[np.ndarray] = []

        def add(word: str) -> int:
            rows.append(model.evidence(word))
            return len(rows) - 1

        places = WordValues(add, max_words=None)
        table = np.zeros((0, len(languages)), np.float32)
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                at = places.of(letter_words(text.as_py()), np.int64)
                if not len(at) or not languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                if len(rows) > len(table):
                    table = np.concatenate([table, np.array(rows[len(table) :], np.float32)])
                total = table[at].sum(0, dtype=np.float64) / np.sqrt(len(at))
                odds = np.exp(total - total.max())
                names.append(languages[int(total.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )
            if len(places) >= 300_000:
                places.clear()
                rows.clear()
                table = table[:0]

    schema = "doc_id long, lang_pred string, score double"
    return id_and_text(documents).mapInArrow(predict, schema).withColumn("doc_id", real_id())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``; a fifth of the ids is never learned from."""
    documents = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit_languages(documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
