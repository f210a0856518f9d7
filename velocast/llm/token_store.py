"""Store token ids in compressed blocks from which single short documents can be read.

A store is a folder with two Parquet tables.  ``dictionary`` holds one
zstandard dictionary, trained on serialized id arrays.  ``blocks`` holds the
documents in ascending order, a few megabytes per row: each document is a
frame of its own, compressed with the dictionary, and the block has an index
of where every frame ends.  Each block names the dictionary by its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import fresh_dir
from velocast.llm.documents import id_and_text, read_documents, real_id, small_slices
from velocast.llm.token_ids import default_tokenizer, word_encoder

BLOCK_BYTES = 4 << 20
_BLOCKS = pa.schema(
    [("part", pa.int32()), ("ids_before", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
     ("dictionary", pa.string()), ("width", pa.int32()), ("doc_ids", pa.binary()), ("id_ends", pa.binary()),
     ("frame_ends", pa.binary()), ("frames", pa.binary())]
)
_BLOCKS_DDL = (
    "part int, ids_before long, first_doc long, last_doc long, dictionary string, width int, "
    "doc_ids binary, id_ends binary, frame_ends binary, frames binary"
)


def _width(tokenizer_file: str) -> int:
    """Bytes for one id: two if the vocabulary fits."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def train_dictionary(
    documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 64 << 10, samples: int = 2000, max_chars: int = 10_000
) -> bytes:
    """Train a dictionary on the ids of about ``samples`` texts of up to ``max_chars`` characters.

    It only helps compression: any text can be stored with any dictionary.
    The sample is taken by a hash of the ids, so each task sends its share of
    it to the driver and no more.  Too few samples to train on are used as
    the dictionary themselves.
    """
    share = samples / max(samples, documents.count())
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1_000_000_000)) < int(share * 1_000_000_000)
    texts = documents.where(chosen & F.length("text").between(1, max_chars)).select("text").limit(2 * samples).collect()
    width = _width(tokenizer_file)
    encoder = word_encoder(tokenizer_file)
    parts = [encoder.encode([r["text"]], end_id)[0].astype(f"<u{width}").tobytes() for r in texts]
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[:size]


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id``, and write a new store at ``path``.

    Documents are ordered by ``doc_id`` (null first), repeated ids by their
    text.  A null text is stored as an empty one.
    """
    spark = documents.sparkSession
    rows = id_and_text(documents)
    dictionary = train_dictionary(rows, tokenizer_file, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    width = _width(tokenizer_file)
    spark.createDataFrame([(name, bytearray(dictionary))], "name string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), level=3)
        part, written = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        sizes: list[int] = []
        frames: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            nonlocal written, held
            packed = [np.array(docs, "<i8"), np.cumsum(sizes, dtype="<i8"), np.cumsum([len(f) for f in frames], dtype="<i8")]
            row = [part, written, docs[0], docs[-1], name, width, *[p.tobytes() for p in packed], b"".join(frames)]
            written += sum(sizes)
            held = 0
            for full in (docs, sizes, frames):
                full.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        for batch in small_slices(batches):
            ids, ends = encoder.encode(batch.column("text").to_pylist(), end_id)
            raw = ids.astype(f"<u{width}")
            begin = 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                docs.append(doc_id)
                sizes.append(end - begin)
                frames.append(compressor.compress(raw[begin:end].tobytes()))
                begin = end
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
        if docs:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    ordered.mapInArrow(encode, _BLOCKS_DDL).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents of a store: ``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit integers).

    ``start`` counts the ids of all documents before this one.  With a
    ``doc_id``, only the blocks that may hold it are read and only its
    frames are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.max(F.struct("ids_before", "id_ends")).alias("last")).collect()
    before, total = {}, 0
    for r in sorted(parts):
        before[r["part"]] = total
        total += r["last"]["ids_before"] + int(np.frombuffer(r["last"]["id_ends"], "<i8")[-1])
    stored = {r["name"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in stored.items()
        }
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                docs, id_ends, frame_ends = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "id_ends", "frame_ends"))
                wanted = np.arange(len(docs)) if doc_id is None else np.flatnonzero(docs == doc_id)
                sizes = np.diff(id_ends, prepend=0)
                starts = before[row["part"]] + row["ids_before"] + id_ends - sizes
                frame_starts = frame_ends - np.diff(frame_ends, prepend=0)
                frames = memoryview(row["frames"])
                reader = readers[row["dictionary"]]
                for some in np.array_split(wanted, len(wanted) // 512 + 1):
                    ids = [
                        np.frombuffer(reader.decompress(frames[frame_starts[i] : frame_ends[i]]), f"<u{row['width']}")
                        .astype("<u4").tobytes()
                        for i in some
                    ]
                    columns = [pa.array(docs[some]), pa.array(starts[some]), pa.array(sizes[some]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    out = blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
    return out.withColumn("doc_id", real_id())


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store and read it back: ``doc_id, start, n_tokens, ids_crc32``."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_documents(spark, data_dir), path, default_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
