"""Fields of bits over hashed keys: they tell for certain that a key is not in a set, in bounded memory.

A key whose bit is set may be in the set or share its bit with one that is.
What such a field lets through must therefore be checked exactly; what it
holds back needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits that one row of the count covers.
PART_BITS = 1 << 15


def field_bits(keys: int, max_bits: int = 1 << 30) -> int:
    """A power of two of about one bit for each key, ``max_bits`` at most."""
    return 1 << (int(min(max_bits, max(PART_BITS, keys))) - 1).bit_length()


def is_marked(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each 64-bit key is set."""
    places = keys.view(np.uint64) % np.uint64(8 * len(field))
    return field[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0


def _counted(places: np.ndarray) -> pa.RecordBatch:
    """How often each place occurs, in a row for each part of the field."""
    places, counts = np.unique(places, return_counts=True)
    parts, firsts = np.unique(places // PART_BITS, return_index=True)
    cut = lambda x: pa.array([p.tobytes() for p in np.split(x, firsts[1:])] if len(parts) else [], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int64)), cut((places % PART_BITS).astype(np.uint16)), cut(np.minimum(counts, 255).astype(np.uint8))],
        ["part", "places", "counts"],
    )


def frequent_keys(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int, bits: int) -> np.ndarray:
    """The field of all keys that occur ``least`` times or more (255 at most) in the arrays that ``keys_of`` yields.

    Counts are added up part by part, so no task holds more than one part.
    Only the field itself, of ``bits`` bits, reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for keys in keys_of(batches):
            found.append((keys.view(np.uint64) % np.uint64(bits)).astype(np.uint32))
            held += len(keys)
            if held > 4_000_000:
                yield _counted(np.concatenate(found))
                found, held = [], 0
        if held:
            yield _counted(np.concatenate(found))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(PART_BITS, np.int64)
        marked = lambda: pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(total >= least, bitorder="little").tobytes()])], ["part", "bits"])
        for batch in batches:
            for own, places, counts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if own != part:
                    if part is not None:
                        yield marked()
                    part, total = own, np.zeros(PART_BITS, np.int64)
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint8)
        if part is not None:
            yield marked()

    counted = rows.mapInArrow(count, "part long, places binary, counts binary").repartition("part").sortWithinPartitions("part")
    field = np.zeros(bits // 8, np.uint8)
    for row in counted.mapInArrow(add, "part long, bits binary").toLocalIterator():
        field[row["part"] * (PART_BITS // 8) :][: PART_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return field


def field_of(rows: DataFrame, key: str, bits: int) -> np.ndarray:
    """The field of all values of a long column."""
    return frequent_keys(rows.select(key), lambda batches: (b.column(0).to_numpy() for b in batches), 1, bits)


def without_marked(batches: Iterator[pa.RecordBatch], key: str, field: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(~is_marked(field, batch.column(key).to_numpy())))


def only_marked(rows: DataFrame, key: str, field: np.ndarray) -> DataFrame:
    """The rows whose ``key`` may be in the field."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(field, batch.column(key).to_numpy())))

    return rows.mapInArrow(keep, rows.schema)
