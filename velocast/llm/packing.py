"""Pack documents into fixed-length training sequences with as little padding as possible.

Only the histogram of piece lengths reaches the driver (at most one count
per length).  There, a linear program over *patterns* (multisets of lengths
that fit into one sequence) is solved by multiplicative weights: lengths
that lag behind their demand get dearer, a knapsack recursion finds the
patterns of the highest value, and these are used a little more.  The
solution is rounded to whole sequences, what is left over is solved again,
and the last few pieces are filled in by best fit.  Every piece then looks
up its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.config import cut_lineage
from velocast.llm.documents import id_and_text, read_documents, real_id, small_slices
from velocast.llm.token_ids import default_tokenizer, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids (``end_id`` appended) into pieces of at most ``capacity``.

    Only longer documents are cut.  Their first piece takes the remainder,
    all others are full.  A null or empty text is the single id ``end_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in small_slices(batches):
            ids, ends = encoder.encode(batch.column("text").to_pylist(), end_id)
            rows = []
            begin = 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                own = ids[begin:end].astype("<u4")
                stops = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own[start:stop].tobytes())))
                    start = stop
                begin = end
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(documents).mapInArrow(cut, PIECES)


def _dearest_fill(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack recursion: the best total price for each room, and the length to put there first (-1: none)."""
    best = np.zeros(capacity + 1)
    first = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        values = best[room - lengths[: fits[room]]] + prices[: fits[room]]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], first[room] = values[k], k
        else:
            best[room], first[room] = best[room - 1], first[room - 1]
    return best, first


def _fractional_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Near-optimal solution of the pattern program: (places in ``lengths``, copies, uses), most used first."""
    covered = np.zeros(len(lengths))
    uses: dict[tuple[int, ...], float] = {}
    tight = np.log(len(lengths) + 1) * 8
    for _ in range(rounds):
        prices = np.exp(-tight * (covered - covered.min())) / counts
        best, first = _dearest_fill(lengths, prices, capacity)
        through = prices + best[capacity - lengths]
        # Each of these is an optimal answer to within a tenth, so their mix is one too and covers more lengths.
        chosen = np.flatnonzero(through >= 0.9 * through.max())
        chosen = chosen[np.argsort(covered[chosen], kind="stable")][:64]
        added = np.zeros(len(lengths))
        patterns = []
        for k in chosen.tolist():
            items, room = [k], capacity - int(lengths[k])
            while room > 0 and first[room] >= 0:
                items.append(int(first[room]))
                room -= int(lengths[items[-1]])
            patterns.append(tuple(sorted(items)))
            np.add.at(added, items, 1.0)
        step = 0.05 / (added / counts).max()
        for pattern in patterns:
            uses[pattern] = uses.get(pattern, 0.0) + step
        covered += step * added / counts
    scale = 1.0 / max(np.median(covered), 1e-9)
    out = []
    for pattern, use in sorted(uses.items(), key=lambda x: (-x[1], x[0])):
        places, copies = np.unique(pattern, return_counts=True)
        out.append((places, copies, use * scale))
    return out


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Fill sequences from the longest piece down, always with the longest that still fits; equal fills go together."""
    while left.any():
        room, fill = capacity, {}
        k = len(lengths) - 1
        while k >= 0:
            k = min(k, int(np.searchsorted(lengths, room, side="right")) - 1)
            while k >= 0 and not left[k]:
                k -= 1
            if k < 0:
                break
            fill[k] = int(min(left[k], room // lengths[k]))
            room -= fill[k] * int(lengths[k])
            k -= 1
        places, copies = np.array(list(fill)), np.array(list(fill.values()))
        times = int((left[places] // copies).min())
        left[places] -= times * copies
        yield places, copies, times


def plan_patterns(
    histogram: dict[int, int], capacity: int, rounds: int = 150, solves: int = 3
) -> list[tuple[dict[int, int], int]]:
    """How often to use which pattern so that every piece of the histogram has exactly one place.

    Returns ``({length: copies}, sequences)`` entries.  Their number depends
    on the distinct lengths, ``rounds`` and ``solves`` and not on the number
    of pieces.
    """
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[int(x)] for x in lengths], np.int64)
    plan: list[tuple[dict[int, int], int]] = []

    def use(places: np.ndarray, copies: np.ndarray, times: int) -> None:
        plan.append((dict(zip(lengths[places].tolist(), copies.tolist())), times))

    for _ in range(solves):
        present = np.flatnonzero(left)
        if not len(present):
            break
        for places, copies, uses in _fractional_patterns(lengths[present], left[present], capacity, rounds):
            places = present[places]
            times = int(min(np.floor(uses), (left[places] // copies).min()))
            if times > 0 and int((lengths[places] * copies).sum()) >= 0.999 * capacity:
                left[places] -= times * copies
                use(places, copies, times)
    for places, copies, times in _best_fit(lengths, left, capacity):
        use(places, copies, times)
    return plan


def _ranked(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, with frequent lengths dealt over many tasks."""
    spark = pieces.sparkSession
    most = max(1, sum(histogram.values()) // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shares = spark.createDataFrame([(k, -(-n // most)) for k, n in histogram.items()], "length long, shares long")
    dealt = pieces.join(F.broadcast(shares), "length").withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "shares")
    )
    before = (
        dealt.groupBy("length", "share").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count"))
        .drop("count")
    )
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32", "start")
    return (
        dealt.withColumn("own", F.row_number().over(own) - 1)
        .join(before, ["length", "share"])
        .withColumn("rank", F.col("before") + F.col("own"))
        .drop("share", "shares", "before", "own")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` has the columns of :func:`token_pieces` with lengths from 1 to
    ``capacity``, and is read three times.  Equal rows get places of their own.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = []
    sequence = 0
    taken = dict.fromkeys(histogram, 0)
    for pattern, times in plan_patterns(histogram, capacity) if histogram else []:
        offset = 0
        for length, copies in pattern.items():
            slots.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    slots.sort()
    length, rank, copies, base, offset = np.array(slots, np.int64).reshape(-1, 5).T
    first = {int(k): int(i) for i, k in reversed(list(enumerate(length)))}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.empty(len(lengths), np.int64)
            for k in np.unique(lengths):
                own = lengths == k
                begin = first[int(k)]
                end = begin + int(np.searchsorted(length[begin:], k, side="right"))
                at[own] = begin + np.searchsorted(rank[begin:end], ranks[own], side="right") - 1
            nth = ranks - rank[at]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.select(["doc_id", "piece", "start", "length", "ids_crc32"]).columns,
                    pa.array(base[at] + nth // copies[at]),
                    pa.array(offset[at] + nth % copies[at] * lengths),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = _ranked(pieces, histogram) if histogram else pieces.withColumn("rank", F.lit(0).cast("long"))
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null text counts as empty, a null ``doc_id``
    stays null, repeated rows are packed each on their own, an empty table
    gives an empty result, and other columns are ignored.
    """
    pieces = cut_lineage(token_pieces(documents, tokenizer_file or default_tokenizer(), capacity))
    packed = pack_pieces(pieces, capacity)
    return packed.withColumn("doc_id", real_id())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus, packed into training sequences of 2048 token ids."""
    return pack_documents(read_documents(spark, data_dir))
