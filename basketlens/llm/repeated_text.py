"""Remove text that an earlier document holds too, byte by byte.

A byte goes if any 50-byte string that covers it also starts in a document with a
smaller doc_id. Twenty-byte grams thinned to local minima find where that can be:
equal 50-byte strings share a kept gram. The stretches around grams that two
documents share are laid side by side, gram under gram, and sorted column by
column from the right: each round puts one symbol before every stretch and
updates the order of the collection (its Burrows-Wheeler order), so that strings
with a common prefix stand together. Neighbours with 50 common bytes are equal
strings; all but those of the least doc_id are removed.

Stretches stream through in order of their gram. Of a gram in very many documents
only stretches that hold something new are kept for comparison.

Null text counts as empty. Rows without a doc_id keep all their bytes and remove
none. Repeated rows don't remove each other; a doc_id stands for one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.chunks import text_chunks
from basketlens.llm.documents import read_documents
from basketlens.llm.shingles import local_minima, mix

MATCH = 50
GRAM = 20
#: Grams in a match; one of them is kept.
SPAN = MATCH - GRAM + 1
#: Bytes of a stretch: every match around one gram.
STRETCH = SPAN - 1 + MATCH
#: Stands for a missing doc_id.
NO_ID = -2 ** 63
#: Stretches compared at a time.
STRETCHES = 60_000

_BASE = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, built from halves; the last places are void."""
    def join(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        out = left * np.uint64(pow(_BASE, shift, 2 ** 64))
        out[:len(out) - done] += right[done:]
        return out

    power = data.astype(np.uint64) + np.uint64(1)
    size, done, whole = 1, 0, None
    while True:
        if GRAM & size:
            whole = power if whole is None else join(whole, power, size)
            done += size
        if 2 * size > GRAM:
            return mix(whole)
        longer = power * np.uint64(pow(_BASE, size, 2 ** 64))
        longer[:-size] += power[size:]
        power, size = longer, 2 * size


def find_grams(docs: DataFrame) -> DataFrame:
    """One row per kept gram: its hash, its document and the byte at which it starts."""
    schema = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32())])

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=2 << 20):
            texts = batch.column("text").to_pylist()
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            if ends[-1] < GRAM:
                continue
            hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8))
            owner = np.repeat(np.arange(len(texts)), sizes)
            at = np.arange(ends[-1])
            full = np.flatnonzero(at + GRAM <= ends[owner])
            kept = full[local_minima(hashes[full], owner[full], SPAN)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[kept].view(np.int64)), batch.column("doc_id").take(pa.array(owner[kept])),
                 pa.array((kept - (ends - sizes)[owner[kept]]).astype(np.int32))], schema=schema)

    return docs.mapInArrow(grams, "gram bigint, doc_id bigint, at int")


def cut_stretches(texts: DataFrame) -> DataFrame:
    """The bytes around each of a text's ``shared`` grams, zeros beyond its ends."""
    schema = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                        ("stretch", pa.binary())])

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=1 << 20):
            for doc_id, text, shared in zip(*(batch.column(c) for c in ("doc_id", "text", "shared"))):
                data = text.as_buffer()
                at = shared.values.field("at").to_numpy()
                padded = np.zeros(SPAN - 1 + data.size + MATCH, np.uint8)
                padded[SPAN - 1:SPAN - 1 + data.size] = np.frombuffer(data, np.uint8)
                rows = np.lib.stride_tricks.sliding_window_view(padded, STRETCH)[at]
                offsets = np.arange(0, STRETCH * len(at) + 1, STRETCH, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [shared.values.field("gram"), pa.array(np.full(len(at), doc_id.as_py())), pa.array(at, pa.int32()),
                     pa.array(np.full(len(at), data.size, np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])],
                    schema=schema)

    return texts.mapInArrow(stretches, "gram bigint, doc_id bigint, at int, size int, stretch binary")


def repeated_starts(stretches: np.ndarray, docs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """For each stretch and start in it, whether the string there also stands in a stretch of a smaller doc.

    ``inside`` tells which strings lie wholly in their text.
    """
    order = np.arange(len(stretches))
    repeated = np.zeros((len(stretches), SPAN), bool)
    for column in range(STRETCH - 1, -1, -1):
        order = order[np.argsort(stretches[order, column], kind="stable")]
        if column < SPAN:
            strings = stretches[order, column:column + MATCH]
            first = np.flatnonzero(np.r_[True, (strings[1:] != strings[:-1]).any(1)])
            owner = np.where(inside[order, column], docs[order], np.iinfo(np.int64).max)
            least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.r_[first, len(order)]))
            repeated[order, column] = inside[order, column] & (owner > least)
    return repeated


def find_repeats(stretches: DataFrame) -> DataFrame:
    """Byte spans (end exclusive) that an earlier document holds too; they may overlap."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("gram", "doc_id", "at", "size")
        held = {n: np.zeros(0, np.int64) for n in names} | {"rows": np.zeros((0, STRETCH), np.uint8)}
        old = 0  # stretches kept from before, whose repeats are known
        for batch in batches:
            for part in (batch.slice(i, STRETCHES) for i in range(0, batch.num_rows, STRETCHES)):
                rows = np.frombuffer(b"".join(part.column("stretch").to_pylist()), np.uint8).reshape(-1, STRETCH)
                new = {n: part.column(n).to_numpy().astype(np.int64) for n in names} | {"rows": rows}
                held = {n: np.concatenate([held[n], new[n]]) for n in held}
                if len(held["gram"]) - old >= STRETCHES:
                    out, held, old = _compare(held, old, schema)
                    yield out
        if len(held["gram"]) > old:
            yield _compare(held, old, schema)[0]

    return (stretches.repartition("gram").sortWithinPartitions("gram", "doc_id")
            .mapInArrow(spans, "doc_id bigint, start int, end int"))


def _compare(held: dict[str, np.ndarray], old: int, schema: pa.Schema) -> tuple[pa.RecordBatch, dict[str, np.ndarray], int]:
    """The new stretches' repeats, and what later stretches of the last gram must be compared with."""
    starts = held["at"][:, None] - (SPAN - 1) + np.arange(SPAN)
    inside = (starts >= 0) & (starts + MATCH <= held["size"][:, None])
    repeated = repeated_starts(held["rows"], held["doc_id"], inside)
    edges = np.diff(np.pad(repeated[old:], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    begin = starts[old:, 0][row]
    out = pa.RecordBatch.from_arrays([pa.array(held["doc_id"][old:][row]), pa.array((begin + first).astype(np.int32)),
                                      pa.array((begin + last + MATCH).astype(np.int32))], schema=schema)
    keep = (held["gram"] == held["gram"][-1]) & (inside & ~repeated).any(1)
    held = {n: v[keep] for n, v in held.items()}
    return out, held, len(held["gram"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, the removed ``spans`` (merged) and the bytes ``kept``."""
    # A key that is never null, so that both joins below read one and the same shuffle.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    holders = Window.partitionBy("gram")
    shared = (find_grams(texts.where(F.col("doc_id") != NO_ID))
              .select("*", F.min("doc_id").over(holders).alias("least"), F.max("doc_id").over(holders).alias("most"))
              .where("least < most").groupBy("doc_id").agg(F.collect_set(F.struct("gram", "at")).alias("shared")))
    spans = (find_repeats(cut_stretches(texts.join(shared, "doc_id").select("doc_id", "text", "shared")))
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("found")))

    @F.arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, found):
            data, merged = text.as_py(), []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            cuts = [0, *(x for span in merged for x in span), len(data)]
            rows.append({"spans": [{"start": a, "end": b} for a, b in merged],
                         "kept": b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))

    return (texts.join(spans, "doc_id", "left").withColumn("cut", cut("text", "found"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.octet_length("text").cast("bigint").alias("n_bytes"), "cut.spans", "cut.kept"))


def repeated_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left once text of earlier ones is removed."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
