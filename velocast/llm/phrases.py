"""Mine phrases whose words occur together more often than apart, by a parse that counts repeated text once.

Texts are cut into chunks before every word whose hash asks for it, so equal
passages are cut alike wherever they stand.  The distinct chunks form a
dictionary with the number of times each was parsed.  Phrases are counted in
the dictionary, weighted by these numbers.  A chunk also holds the first words
of the next one, so that phrases across the border are found; they belong to
the chunk in which they start.

Most pairs of words are rare, and no phrase with a rare pair can be frequent.
Pairs are therefore counted by hash first.  What may be frequent is marked in
a bit field of bounded size, and only phrases made of marked pairs are counted
as texts.  Those counts are exact at any size of the field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.config import cut_lineage
from velocast.llm.bit_fields import field_bits, frequent_keys, is_marked
from velocast.llm.documents import read_documents, small_slices
from velocast.llm.word_hashes import hashes_at, mix

SPACE, BREAK, BORDER = 32, 10, 13
#: One word in so many starts a chunk.
CHUNK_WORDS = 32


def _normal_bytes() -> np.ndarray:
    """A-Z become lower case, a tab a space, and whatever ends a piece a line feed."""
    out = np.arange(256, dtype=np.uint8)
    out[65:91] += 32
    out[9] = SPACE
    out[[ord(c) for c in ".,;:!?\n\v\f\r"]] = BREAK
    return out


def _word_hashes(data: np.ndarray, separates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum(), dtype=np.int32)
    places -= np.repeat(firsts.astype(np.int32), sizes)
    return mix(np.add.reduceat(hashes_at(data[~separates].astype(np.int32), places), firsts), 3)


def text_chunks(texts: pa.StringArray, longest: int) -> tuple[list[bytes], np.ndarray]:
    """The chunks of all texts and the number of the text of each.

    In a chunk every word is followed by a space, or by a line feed at the end
    of its piece.  :data:`BORDER` stands before the words that are only there
    to complete phrases of up to ``longest`` words.
    """
    ended = pa.compute.binary_join_element_wise(texts, "", "\n")
    offsets = np.frombuffer(ended.buffers()[1], np.int32)[ended.offset : ended.offset + len(ended) + 1].astype(np.int64)
    data = _normal_bytes()[np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    separates = (data == SPACE) | (data == BREAK)
    starts = np.flatnonzero(~separates & np.concatenate([[True], separates[:-1]]))
    if not len(starts):
        return [], np.zeros(0, np.int64)
    ends = np.flatnonzero(separates & np.concatenate([[False], ~separates[:-1]]))
    after = np.minimum.reduceat(np.where(separates, data, 255), ends)
    kept = ~separates
    kept[ends] = True
    data[ends] = after
    sizes = ends - starts
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
    opens = _word_hashes(data, separates, sizes) % np.uint64(CHUNK_WORDS) == 0
    opens[0] = True
    opens[1:] |= text[1:] != text[:-1]
    first = np.flatnonzero(opens)
    stop = np.concatenate([first[1:], [len(starts)]])
    reach = stop.copy()
    for n in range(longest - 1):
        reach += (reach - stop == n) & (after[reach - 1] == SPACE)
    stream = data[kept].tobytes()
    borders = zip(begin[first].tolist(), begin[stop].tolist(), begin[reach].tolist())
    return [b"%b\r%b" % (stream[a:b], stream[b:c]) for a, b, c in borders], text[first]


def chunk_dictionary(documents: DataFrame, longest: int) -> DataFrame:
    """Distinct chunks of each language with how often they were parsed: ``lang, text, n``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 2 << 20):
            chunks, text = text_chunks(batch.column("text"), longest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text)), pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "text"]
            )

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return cut_lineage(texts.mapInArrow(parse, "lang string, text string").groupBy("lang", "text").agg(F.count("*").alias("n")))


class _Chunks:
    """The words of some chunks: where they are, which chunk they are of, and which words follow them in its pieces."""

    def __init__(self, chunks: pa.StringArray) -> None:
        offsets = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset : chunks.offset + len(chunks) + 1].astype(np.int64)
        data = np.frombuffer(chunks.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        before = np.arange(len(chunks) + 1)
        bounds = offsets - offsets[0] - before
        borders = np.flatnonzero(data == BORDER) - before[:-1]
        self.data = data[data != BORDER]
        separates = (self.data == SPACE) | (self.data == BREAK)
        self.ends = np.flatnonzero(separates)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        self.chunk = np.searchsorted(bounds, self.starts, side="right") - 1
        self.own = self.starts < borders[self.chunk]
        self.goes_on = (self.data[self.ends] == SPACE) & (self.ends + 1 != bounds[self.chunk + 1])
        self._hashes = _word_hashes(self.data, separates, self.ends - self.starts)

    def pairs(self) -> np.ndarray:
        """A hash for every word that goes on and the word after it, 0 for the others."""
        out = np.zeros(len(self.starts), np.uint64)
        out[:-1] = mix(self._hashes[:-1] * np.uint64(3) + self._hashes[1:], 4)
        return np.where(self.goes_on, out, np.uint64(0))

    def texts(self, first: np.ndarray, words: int) -> pa.StringArray:
        """The phrases of so many words that start at the words ``first``."""
        begin, size = self.starts[first], self.ends[first + words - 1] - self.starts[first]
        offsets = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def frequent_pairs(dictionary: DataFrame, least: int, max_bits: int = 1 << 30) -> np.ndarray:
    """A field of bits in which those of all word pairs that occur ``least`` times or more are set.

    It has about a bit for each word of the dictionary, and ``max_bits`` at
    most.  Where hashes share a bit, rare pairs may be marked too.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in small_slices(batches, 2 << 20):
            chunks = _Chunks(batch.column("text"))
            used = np.flatnonzero(chunks.own & chunks.goes_on)
            yield np.repeat(chunks.pairs()[used], np.minimum(batch.column("n").to_numpy(), least)[chunks.chunk[used]])

    return frequent_keys(dictionary, pairs, least, field_bits(dictionary.count() * CHUNK_WORDS, max_bits))


def phrase_counts(dictionary: DataFrame, field: np.ndarray, longest: int) -> DataFrame:
    """``lang, words, phrase, f`` for all single words and for the phrases whose pairs are all marked in ``field``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 2 << 20):
            chunks = _Chunks(batch.column("text"))
            marked = chunks.goes_on & is_marked(field, chunks.pairs())
            langs = batch.column("lang").dictionary_encode()
            reaches = chunks.own
            for words in range(1, longest + 1):
                first = np.flatnonzero(reaches)
                chunk = chunks.chunk[first]
                table = pa.table({
                    "lang": langs.indices.take(pa.array(chunk)), "phrase": chunks.texts(first, words), "f": batch.column("n").take(pa.array(chunk))
                }).group_by(["lang", "phrase"], use_threads=False).aggregate([("f", "sum")]).combine_chunks()
                for part in table.to_batches():
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(part.column("lang")), pa.array(np.full(len(part), words, np.int32)), part.column("phrase"), part.column("f_sum")],
                        ["lang", "words", "phrase", "f"],
                    )
                onward = np.zeros(len(reaches), bool)
                onward[: len(marked) - words + 1] = marked[words - 1 :]
                reaches = reaches & onward

    counted = dictionary.mapInArrow(count, "lang string, words int, phrase string, f long")
    return cut_lineage(counted.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")))


def _part(first: Column, last: Column) -> Column:
    """The words ``first`` to ``last`` of the phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def phrases(
    documents: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000, max_bits: int = 1 << 30
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece of a text and occurs
    ``a`` times, ``least`` or more.  Cut in two, its parts occur ``l`` and
    ``r`` times, and the cut scores the whole part of 1,000,000 a a / (l r).
    The cut with the lowest score counts, of several the first.  Phrases inside
    a longer one that occurs ``covered_percent`` of their times or more are left
    out.  Equal scores are ranked by ``a``, then by the bytes of the phrase.
    ``n`` is the number of all words of the language.  A null language counts
    as ``und``, a null text as empty; repeated rows count each time.
    """
    dictionary = chunk_dictionary(documents, longest)
    counts = phrase_counts(dictionary, frequent_pairs(dictionary, least, max_bits), longest)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counts.where(F.col("f") >= least)
    candidates = frequent.where("words > 1")
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("f"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", F.col("f").alias("a"), "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.withColumnsRenamed({"part": side, "f": name}), ["lang", side])
    score = F.expr(
        "cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000 div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(1), F.col("words")), lambda i: F.transform(F.sequence(i, F.col("words")), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    covered = (
        candidates.where("words > 2").select("lang", "phrase", "f", "words", F.explode(inner).alias("at"))
        .where((F.col("at.j") > F.col("at.i")) & (F.col("at.j") - F.col("at.i") + 1 < F.col("words")))
        .select("lang", _part(F.col("at.i"), F.col("at.j")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    )
    left = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most closely bound phrases of each language in all documents."""
    return phrases(read_documents(spark, data_dir))
