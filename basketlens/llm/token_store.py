"""Bit-packed token files: every id takes as many bits as the vocabulary needs.

A store is a folder of Parquet files. Each row is a block of whole documents:
the ids packed back to back in ``payload``, the documents' lengths beside them,
and ``first``, the ids that stand before the block in its part. Parts follow each
other in ascending doc_id order, so any document or id range is found from the
small columns alone and unpacked with numpy, without reading other payloads.

Null text counts as empty; such a document holds just the end id. Null doc_ids
sort first, equal doc_ids by text. An empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.chunks import text_chunks, texts_of
from basketlens.llm.documents import read_documents
from basketlens.llm.tokens import default_tokenizer, encoder
from basketlens.session import fresh_dir

#: A block is closed once it holds this many ids; longer documents make longer blocks.
BLOCK_IDS = 1 << 16
END_ID = 2

BLOCKS = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("payload", pa.binary())])
BLOCKS_DDL = ("part int, first bigint, n_ids bigint, bits int, doc_ids array<bigint>, "
              "lengths array<bigint>, payload binary")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits one after another, lowest bit first."""
    flags = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(flags.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` ids from position ``start`` on, as unsigned 32-bit integers."""
    if count is None:
        count = len(payload) * 8 // bits - start
    if not count:
        return np.empty(0, "<u4")
    at = (start + np.arange(count, dtype=np.int64)) * bits
    begin = int(at[0]) >> 3
    raw = np.frombuffer(payload, np.uint8)[begin:(int(at[-1]) + bits + 7) // 8]
    raw = np.concatenate([raw, np.zeros(5, np.uint8)]).astype(np.uint64)
    byte = (at >> 3) - begin
    value = raw[byte]
    for k in range(1, (bits + 14) // 8):
        value = value | raw[byte + k] << np.uint64(8 * k)
    return (value >> (at & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the store in ascending doc_id order."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        bits = max(words.vocabulary - 1, end_id, 1).bit_length()
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        first = size = 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "first": first, "n_ids": size, "bits": bits, "doc_ids": doc_ids,
                   "lengths": [len(x) // 4 for x in held],
                   "payload": pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for batch in text_chunks(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(texts_of(batch)), strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    first, size, doc_ids, held = first + size, 0, [], []
        if held:
            yield block()

    (docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS_DDL).write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's blocks with ``start``, the ids that stand before each block in the whole store."""
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row per part: a single small window.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("first"))


def document_checksums(blocks: DataFrame) -> DataFrame:
    """One row per document of a store: doc_id, start, n_tokens and the CRC-32 of its ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("doc_ids", "lengths", "payload", "bits", "start")}
                lengths = np.array(row["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(row["payload"].as_py(), row["bits"].as_py(), 0, int(ends[-1]))
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * (b - n):4 * b]) for n, b in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], schema=schema)

    return (blocks.select("doc_ids", "lengths", "payload", "bits", "start")
            .mapInArrow(rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def token_store_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a packed store and list what reading it back gives."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_documents(spark, folder), path, default_tokenizer())
    return document_checksums(read_token_store(spark, path))
