"""Remove passages that appeared earlier in the corpus.

A window is a fixed number of consecutive words.  Every word is removed that
lies in a window whose words also start at an earlier place: in a document
with a smaller id, or earlier in the same one.

Hashing and shuffling every window would move several times the corpus.
Each window is therefore first represented by its *anchor*, the least hash
among its short word sequences; neighbouring windows mostly share it.  Only
windows whose anchor occurs more than once can repeat.  Short sequences recur
far more often than whole windows, so the hashes of those windows are counted
next, in a field of bits, and only the ones that may occur more than once are
grouped by their whole content.  The grouping combines counts and first
places before the shuffle, so a passage that very many documents share
costs no more than others.

Texts are read where they are stored.  Only those that may be copies of
others, and those from which something is cut, are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import cut_lineage, temporary_tables
from velocast.llm.bit_fields import field_bits, field_of, frequent_keys, is_marked, only_marked, without_marked
from velocast.llm.documents import id_columns, read_documents, real_id, small_slices
from velocast.llm.word_hashes import hash_words

SLICE = 2 << 20
ANCHOR_WORDS = 8
#: Among the starts of a text's repeated windows: all of them.
WHOLE_TEXT = -1
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _windows(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: its hash, its anchor, the text it is in and its first word there."""
    words = hash_words(texts)
    hashes, inside = words.shingles(size)
    least, _ = words.shingles(ANCHOR_WORDS)
    reach, span = 1, size - ANCHOR_WORDS + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    at = np.flatnonzero(inside)
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    return hashes[at], least[at], owner, at - words.bounds[owner]


def _repeated_anchors(texts: DataFrame, copied: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The field of anchors that occur more than once: one for each run of windows with it, and more for repeats in a text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in _originals(batches, copied):
            hashes, anchors, owner, _ = _windows(batch.column("text"), size)
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            # A window can repeat within the run of its anchor, which would count once.
            order = np.argsort(hashes, kind="stable")
            again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
            yield anchors[np.concatenate([np.flatnonzero(new), again])]

    return frequent_keys(texts, find, 2, bits)


def _repeated_windows(texts: DataFrame, copied: np.ndarray, anchors: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The field of windows that occur more than once, among those whose anchor is marked."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in _originals(batches, copied):
            hashes, own, _, _ = _windows(batch.column("text"), size)
            yield hashes[is_marked(anchors, own)]

    return frequent_keys(texts, find, 2, bits)


def _originals(batches: Iterator[pa.RecordBatch], copied: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Small slices of the rows that are known to be no copies, or may be one by their version's bit alone."""
    for batch in batches:
        known = batch.column("checked").to_numpy(zero_copy_only=False)
        kept = known | ~is_marked(copied, batch.column("version").to_numpy())
        yield from small_slices(iter([batch.filter(pa.array(kept))]), SLICE)


def _candidates(texts: DataFrame, copied: np.ndarray, anchors: np.ndarray, repeated: np.ndarray, size: int) -> DataFrame:
    """``doc_id, version, window, check, start`` of the windows marked in both fields; two hashes tell windows apart."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _originals(batches, copied):
            hashes, own, owner, start = _windows(batch.column("text"), size)
            kept = np.flatnonzero(is_marked(anchors, own) & is_marked(repeated, hashes))
            other, inside = hash_words(batch.column("text"), seed=1).shingles(size)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.select(["doc_id", "version"]).take(pa.array(owner[kept])).columns,
                    pa.array(hashes[kept].view(np.int64)),
                    pa.array(other[inside][kept].view(np.int64)),
                    pa.array(start[kept].astype(np.int32)),
                ],
                ["doc_id", "version", "window", "check", "start"],
            )

    return texts.mapInArrow(find, "doc_id long, version long, window long, check long, start int")


def passage_cuts(text: str, words: Sequence[tuple[int, int]], covered: np.ndarray) -> list[tuple[int, int]]:
    """Character spans that take the ``covered`` words out of a text; ``words`` has the span of each word.

    Of the white space before and after a passage one stays: the one with
    more line breaks, or else the one after it.
    """
    change = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).tolist()
    cuts = []
    for first, end in zip(change[::2], change[1::2]):
        before = words[first - 1][1] if first else 0
        after = words[end][0] if end < len(words) else len(text)
        begin, stop = words[first][0], words[end - 1][1]
        if first and (end == len(words) or text.count("\n", stop, after) >= text.count("\n", before, begin)):
            cuts.append((before, stop))
        else:
            cuts.append((begin if first else 0, after))
    return cuts


def _without_windows(documents: DataFrame, size: int, skipped: np.ndarray | None = None) -> DataFrame:
    """Cut the words that a window in ``starts`` covers: ``doc_id, others, n_words, n_removed, cuts, kept``.

    Rows whose version is marked in ``skipped`` are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches if skipped is None else without_marked(batches, "version", skipped), SLICE):
            counts, removed, spans, texts = [], [], [], []
            for value, starts in zip(batch.column("text"), batch.column("starts")):
                text = value.as_py()
                if not starts.is_valid:
                    counts.append(len(_WORD.findall(text)))
                    removed.append(0)
                    spans.append([])
                    texts.append(text)
                    continue
                words = [m.span() for m in _WORD.finditer(text)]
                begins = starts.values.to_numpy()
                if WHOLE_TEXT in begins:
                    begins = np.arange(len(words) - size + 1)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, begins + size, -1)
                covered = np.cumsum(change[:-1]) > 0
                cuts = passage_cuts(text, words, covered)
                counts.append(len(words))
                removed.append(int(covered.sum()))
                spans.append([{"start": a, "stop": b} for a, b in cuts])
                edges = [0, *[x for span in cuts for x in span], len(text)]
                texts.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
            columns = [
                pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "others"]).columns, *columns], ["doc_id", "others", "n_words", "n_removed", "cuts", "kept"]
            )

    others = documents.schema["others"].dataType.simpleString()
    return documents.mapInArrow(
        cut, f"doc_id long, others {others}, n_words long, n_removed long, cuts array<struct<start:int,stop:int>>, kept string"
    )


def _repeated_starts(text: DataFrame, size: int) -> DataFrame:
    """``doc_id, version, starts``: for every text that repeats earlier windows, where they begin in it."""
    key = ["doc_id", "version"]
    places = cut_lineage(text.select(*key, F.xxhash64(F.lit(1), "text").alias("check"), F.octet_length("text").alias("bytes")))
    rows, size_in_bytes = places.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    several = places.groupBy("version", "check").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied = field_of(several, "version", field_bits(8 * rows))
    # A copy of a whole earlier text goes as a whole, and no window is ever first in it.
    copies = places.join(several, ["version", "check"]).where("doc_id > first").select(*key).distinct()
    firsts = cut_lineage(only_marked(text, "version", copied).join(copies, key, "left_anti"))
    originals = text.withColumn("checked", F.lit(False)).unionByName(firsts.withColumn("checked", F.lit(True)))
    bits = field_bits(size_in_bytes // 8)
    anchors = _repeated_anchors(originals, copied, size, bits)
    repeated = _repeated_windows(originals, copied, anchors, size, bits)
    windows = cut_lineage(_candidates(originals, copied, anchors, repeated, size))
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first.drop("n"), ["window", "check"]).where(place > F.col("first")).select(*key, "start")
    whole = copies.withColumn("start", F.lit(WHOLE_TEXT))
    return cut_lineage(later.unionByName(whole).groupBy(*key).agg(F.collect_set("start").alias("starts")), lasting=True)


def remove_repeated_passages(documents: DataFrame, size: int = 20, others: Sequence[str] = ()) -> DataFrame:
    """``doc_id, others, n_words, n_removed, cuts, kept`` for every row of ``documents``.

    ``others`` is a struct of the columns named so, passed through unchanged.

    ``kept`` is the text without the character spans in ``cuts`` and otherwise
    unchanged, line breaks and indentation included.  Windows have ``size``
    words and are judged on the texts as given.  A null text counts as empty.
    A null id sorts before all others.  Rows that repeat an id and its text
    are the same place and both stay.
    """
    if size <= ANCHOR_WORDS:
        raise ValueError(f"a window needs more than {ANCHOR_WORDS} words")
    key = ["doc_id", "version"]
    source = documents.select(
        *id_columns(), F.struct(*[F.col(c) for c in others] or [F.lit(None).cast("int").alias("none")]).alias("others")
    ).withColumn("version", F.xxhash64("text"))
    with temporary_tables():
        starts = _repeated_starts(source.select(*key, "text"), size)
    touched = field_of(starts, "version", field_bits(8 * starts.count()))
    unchanged = _without_windows(source.withColumn("starts", F.lit(None).cast("array<int>")), size, skipped=touched)
    changed = _without_windows(only_marked(source, "version", touched).join(starts, key, "left"), size)
    return unchanged.unionByName(changed).withColumn("doc_id", real_id())


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without repeated passages of 20 words or more: ``doc_id, n_words, n_removed, kept_sha256``.

    The hash is that of the kept words joined by single spaces.
    """
    kept = remove_repeated_passages(read_documents(spark, data_dir))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
