"""Find groups of near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  Such sets differ in at most H shingles, where H follows from
their sizes.  All possible shingles are therefore hashed into H + 1 segments
or more: two linked sets agree on at least one whole segment.  Documents
look each other up by their segments, per band of set sizes, and every
candidate is verified on the texts.

* A few segments more than needed are made, so that each document can leave
  out its cheapest ones, which hold the fewest shingles and would match by
  chance.  All documents leave out by the same order, so no link is lost.
* Where H is 1, the whole set is the only segment and is looked up with its
  one-deletion neighbourhood.

Documents with equal sets are joined through the least id among them.
Within a segment's group, not all pairs are tried: its first members are
compared with the others, and then only members that are not yet in one
component go on, with more and more members compared at a time.  From then
on a pair needs parity bits that agree well enough before its texts are
read: the bits of two sets never differ in more places than the sets do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.config import cut_lineage, temporary_tables
from velocast.llm.documents import id_and_text, read_documents, real_id, small_slices
from velocast.llm.word_hashes import hash_words, mix
from velocast.operators.components import connected_components

SLICE = 2 << 20
_BAND = 1.5
_PARITY_WORDS = 8


@dataclass(frozen=True)
class Likeness:
    """Sets of ``words``-word shingles link when ``100 * common >= percent * all``."""

    words: int = 5
    percent: int = 80

    def sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
        words = hash_words(texts, fold_case=True)
        shingles, _ = words.shingles(self.words)
        out = []
        for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - begin >= self.words:
                own = shingles[begin : end - self.words + 1]
            else:
                own = np.zeros(min(1, end - begin), np.uint64)
                for k in range(begin, end):
                    own = mix(own + words.hashes[k : k + 1], end - begin)
            out.append(np.unique(own))
        return out

    def band(self, size: int) -> int:
        band = int(np.log(size) / np.log(_BAND))
        return band + (size >= self.band_start(band + 1)) - (size < self.band_start(band))

    def band_start(self, band: int) -> int:
        return int(np.ceil(_BAND**band))

    def most_apart(self, band: int) -> int:
        """The most shingles that a linked pair can differ in if its smaller set is in this band."""
        return (100 - self.percent) * (self.band_start(band + 1) - 1) // self.percent

    def links(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return common > 0 and 100 * common >= self.percent * (len(a) + len(b) - common)


def segment_keys(shingles: np.ndarray, likeness: Likeness) -> np.ndarray:
    """Lookup keys of one set; any two different sets that link have a key in common."""
    if not len(shingles):
        return shingles
    own = likeness.band(len(shingles))
    least = -(-len(shingles) * likeness.percent // 100)
    keys = [_band_keys(shingles, b, likeness.most_apart(b)) for b in range(likeness.band(max(1, least)), own + 1)]
    return np.unique(np.concatenate(keys))


def _band_keys(shingles: np.ndarray, band: int, apart: int) -> np.ndarray:
    if apart == 0:
        return np.zeros(0, np.uint64)
    if apart == 1:
        parts = mix(shingles, 2)
        whole = parts.sum(dtype=np.uint64)
        return mix(np.append(whole - parts, whole), 1000 + band)
    spare = max(1, (apart + 1) // 8)
    segments = apart + 1 + spare
    found = []
    for attempt in range(4):
        place = (mix(shingles, 10 + attempt) % np.uint64(segments)).astype(np.int64)
        counts = np.bincount(place, minlength=segments)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles, 3)[np.argsort(place, kind="stable")])])
        ends = np.cumsum(counts)
        values = mix(sums[ends] - sums[ends - counts] + np.arange(segments, dtype=np.uint64), 1000 * (attempt + 2) + band)
        kept = np.lexsort((values, counts))[spare:]
        empty = counts[kept] == 0
        # Sets with too many empty segments would meet in those; they are dealt anew among themselves instead.
        last = attempt == 3 or not empty.any()
        found.append(values[kept if last else kept[~empty]])
        if last:
            break
    return np.concatenate(found)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """512 bits in 64-bit words: whether an odd number of the set's shingles falls on each."""
    place = (mix(shingles, 4) % np.uint64(64 * _PARITY_WORDS)).astype(np.int64)
    odd = np.bincount(place, minlength=64 * _PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(likeness: Likeness) -> Column:
    """Whether a pair can link by its sizes and parity bits; true for every pair that does."""
    apart = F.lit(0)
    for i in range(_PARITY_WORDS):
        apart += F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("hub_parity")[i]))
    sizes = F.col("n_shingles") + F.col("hub_n_shingles")
    return apart * (100 + likeness.percent) <= sizes * (100 - likeness.percent)


def _described(documents: DataFrame, likeness: Likeness) -> DataFrame:
    """``doc_id, n_shingles, set_hash, keys, parity`` for every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, SLICE):
            sets = likeness.sets(batch.column("text"))
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                pa.array([segment_keys(x, likeness).view(np.int64) for x in sets], pa.list_(pa.int64())),
                pa.array([parity_bits(x) for x in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "keys", "parity"])

    schema = "doc_id long, n_shingles long, set_hash binary, keys array<long>, parity array<long>"
    return documents.mapInArrow(describe, schema)


def _verified(pairs: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs ``src, dst`` whose texts really link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, SLICE):
            left, right = likeness.sets(batch.column("text")), likeness.sets(batch.column("other"))
            kept = pa.array([likeness.links(a, b) for a, b in zip(left, right)], pa.bool_())
            yield batch.select(["src", "dst"]).filter(kept)

    joined = (
        pairs.join(texts.withColumnRenamed("doc_id", "dst"), "dst")
        .join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("other")), "src")
        .select("src", "dst", "text", "other")
    )
    return joined.mapInArrow(check, "src long, dst long")


def _links(members: DataFrame, classes: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Enough true links between members of common groups to connect every component.

    ``members`` has ``key, doc_id, rank``; ``classes`` has the sizes and
    parity bits, which are looked up only for groups still open.  Each round compares some more of
    the lowest-ranked members of each group with those after them that are
    not yet in the same component.  It ends when nothing is left to compare.
    """
    links: DataFrame | None = None
    done, width = 0, 1
    open_groups = members.withColumn("label", F.col("doc_id"))
    while True:
        hubs = open_groups.where((F.col("rank") > done) & (F.col("rank") <= done + width))
        hubs = hubs.select("key", *[F.col(c).alias(f"hub_{c}") for c in hubs.columns if c != "key"])
        worth_reading = (F.col("rank") > F.col("hub_rank")) & (F.col("label") != F.col("hub_label"))
        if done:
            worth_reading &= _may_link(likeness)
        pairs = (
            hubs.join(open_groups, "key").where(worth_reading)
            .select(F.col("hub_doc_id").alias("src"), F.col("doc_id").alias("dst"))
            .distinct()
        )
        found = cut_lineage(_verified(pairs, texts, likeness))
        links = found if links is None else links.unionByName(found)
        done, width = done + width, width * 8
        labels = connected_components(members.select(F.col("doc_id").alias("id")).distinct(), links)
        labelled = members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id")
        mixed = labelled.groupBy("key").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.max("rank").alias("size")
        ).where((F.col("low") != F.col("high")) & (F.col("size") > done + 1)).select("key")
        open_groups = cut_lineage(
            labelled.join(mixed, "key").join(classes, "doc_id").select("key", "doc_id", "rank", "label", "n_shingles", "parity")
        )
        if open_groups.isEmpty():
            return links


def near_duplicate_links(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``src, dst`` for every two different shingle sets that link, each named by the least id that has it.

    Unlike :func:`near_duplicate_groups`, this compares all pairs that share
    a segment, so the work grows with the square of a group of near-duplicates,
    as the number of its links does.  Ids are treated as there.
    """
    source = id_and_text(documents)
    classes = cut_lineage(
        _described(source, likeness).where("n_shingles > 0").groupBy("set_hash").agg(
            F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("keys", "n_shingles", "parity")]
        )
    )
    members = classes.select("doc_id", "n_shingles", "parity", F.explode("keys").alias("key"))
    hubs = members.select("key", *[F.col(c).alias(f"hub_{c}") for c in members.columns if c != "key"])
    pairs = (
        hubs.join(members, "key").where((F.col("hub_doc_id") < F.col("doc_id")) & _may_link(likeness))
        .select(F.col("hub_doc_id").alias("src"), F.col("doc_id").alias("dst"))
        .distinct()
    )
    texts = source.join(classes.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    return _verified(pairs, texts, likeness).distinct().select(real_id("src"), real_id("dst"))


def near_duplicate_groups(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the least id that can be reached by links, the
    document itself included.  Documents without words have no shingles and
    stand alone.  A null id sorts before all others; rows that share an id
    count as one document.
    """
    with temporary_tables():
        return _grouped(id_and_text(documents), likeness)


def _grouped(source: DataFrame, likeness: Likeness) -> DataFrame:
    # The keys take more room than all else; their table is gone before they are dealt out.
    with temporary_tables():
        every = cut_lineage(_described(source, likeness))
        described = cut_lineage(every.select("doc_id", "n_shingles", "set_hash"), lasting=True)
        classes = cut_lineage(
            every.where("n_shingles > 0").groupBy("set_hash").agg(
                F.min("doc_id").alias("first"), *[F.any_value(c).alias(c) for c in ("keys", "n_shingles", "parity")]
            ),
            lasting=True,
        )
    members = cut_lineage(
        classes.select(F.col("first").alias("doc_id"), F.explode("keys").alias("key"))
        .withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
    )
    # The text that others were copied from shares the most segments; compared first, it links them all at once.
    shared = members.groupBy("doc_id").agg(F.sum("size").alias("shared"))
    by_shared = Window.partitionBy("key").orderBy(F.desc("shared"), "doc_id")
    members = cut_lineage(
        members.join(shared, "doc_id").select("doc_id", "key", F.row_number().over(by_shared).alias("rank"))
    )
    texts = cut_lineage(source.join(members.select("doc_id").distinct(), "doc_id", "left_semi").distinct())
    links = _links(members, classes.withColumnRenamed("first", "doc_id"), texts, likeness)
    same = described.where("n_shingles > 0").join(classes.select("set_hash", "first"), "set_hash").select(
        F.col("doc_id").alias("src"), F.col("first").alias("dst")
    )
    edges = same.where(F.col("src") != F.col("dst")).unionByName(links)
    labels = connected_components(described.select(F.col("doc_id").alias("id")).distinct(), edges)
    groups = described.join(labels.withColumnRenamed("id", "doc_id"), "doc_id")
    return cut_lineage(groups.select(real_id(), "n_shingles", real_id("label").alias("component_id")), lasting=True)


def one_of_each_group(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, with one row left of each group of near-duplicates.

    Rows are told apart by id and text, so rows without an id are judged by
    their texts.  Documents without words all stay, but for repeated rows.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(documents.select(row.alias("doc_id"), "text"), likeness)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_chosen")).distinct()
    return documents.withColumn("_row", row).join(chosen, F.col("_row") == F.col("_chosen")).dropDuplicates(["_row"]).select(documents.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: four-word shingles, similarity of 0.85 or more."""
    return near_duplicate_groups(read_documents(spark, data_dir), Likeness(words=4, percent=85))
