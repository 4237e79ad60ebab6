"""Pack documents' token ids into training sequences of one window with little padding.

Each document is encoded once and cut into full windows and a rest. Which rests
share a window is decided on the histogram of their lengths alone: combinations of
two or three lengths that fill a window exactly get repeat counts by non-negative
least squares, rounded down; what remains is packed greedily. Every piece then
finds its place from its rank among the pieces of its length.

Null text counts as empty; such a document is its end id. Tables without rows
stay so. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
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

WINDOW = 1024
END_ID = 0

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "part int, place bigint")


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece; ``place`` counts the pieces of its length before it in its part."""
    schema = pa.schema([(name, pa.int32() if name == "part" else pa.int64())
                        for name in (c.split()[0] for c in PIECES.split(", "))])

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in text_chunks(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(texts_of(batch)), strict=True):
                raw = memoryview(ids + end)
                total = len(raw) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    rows.append((doc_id, start, length, zlib.crc32(raw[4 * start:4 * (start + length)]), total,
                                 part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)],
                                             schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(pieces, PIECES))


def exact_fills(lengths: list[int], window: int) -> np.ndarray:
    """All combinations of two, then three of ``lengths`` that add up to ``window``; 0 for no third."""
    have = np.zeros(window + 1, bool)
    have[lengths] = True
    kept = np.array(sorted(lengths), np.int64)
    pairs = [(a, window - a, 0) for a in kept if a <= window - a and have[window - a]]
    triples = []
    for a in kept[kept <= window // 3]:
        b = kept[(kept >= a) & (kept <= (window - a) // 2)]
        b = b[have[window - a - b]]
        triples.append(np.stack([np.full(len(b), a), b, window - a - b], 1))
    return np.concatenate([np.array(pairs, np.int64).reshape(-1, 3), *triples])


def solve_repeats(fills: np.ndarray, histogram: np.ndarray, sweeps: int = 4) -> np.ndarray:
    """Non-negative repeat counts whose use of each length is near the histogram, by coordinate descent."""
    left = histogram.astype(float).tolist()
    left[0] = 0.0
    rows = [tuple(Counter(x for x in fill if x).items()) for fill in fills.tolist()]
    norms = [sum(n * n for _, n in row) for row in rows]
    repeats = [0.0] * len(rows)
    for _ in range(sweeps):
        for i, row in enumerate(rows):
            step = sum(n * left[x] for x, n in row) / norms[i]
            step = max(step, -repeats[i])
            if step:
                repeats[i] += step
                for x, n in row:
                    left[x] -= n * step
    return np.array(repeats)


def plan_sequences(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[list[int], int]]:
    """Sequences as (lengths in order, how often), using every piece exactly once."""
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    fills = exact_fills(np.flatnonzero(left).tolist(), window)
    repeats = np.floor(solve_repeats(fills, left) + 1e-9).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] <= 0:
            break
        row = Counter(x for x in fills[i].tolist() if x)
        times = min(int(repeats[i]), *(int(left[x]) // n for x, n in row.items()))
        if times > 0:
            plan.append((sorted(row.elements(), reverse=True), times))
            for x, n in row.items():
                left[x] -= n * times
    while left.any():
        plan.append(_greedy(left, window))
    return plan


def _greedy(left: np.ndarray, window: int) -> tuple[list[int], int]:
    """Fill a window from the longest piece on, by the pair that fills it best, and repeat it while pieces last."""
    row = [int(np.flatnonzero(left)[-1])]
    left[row[0]] -= 1
    room = window - row[0]
    while room:
        lengths = np.flatnonzero(left[:room + 1])
        if not len(lengths):
            break
        options = np.r_[0, lengths]
        second = options[np.searchsorted(options, room - lengths, side="right") - 1]
        second = np.where((second == lengths) & (left[lengths] < 2), 0, second)
        best = int(np.argmax(lengths + second))
        for x in (int(lengths[best]), int(second[best])):
            if x:
                row.append(x)
                left[x] -= 1
                room -= x
    more = min(int(left[x]) // n for x, n in Counter(row).items())
    for x in row:
        left[x] -= more
    return sorted(row, reverse=True), more + 1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece with its sequence and its offset there."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    cut_documents(docs, tokenizer, window, end_id).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per length, so no more rows than the window has ids.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for row, times in plan_sequences(histogram, window):
        offset = 0
        for length, each in Counter(row).items():  # equal lengths stand side by side
            slots.setdefault(length, []).append((used[length], sequence, each, offset))
            used[length] += each * times
            offset += each * length
        sequence += times

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = []
        for length, rank in zip(lengths.to_pylist(), ranks.to_pylist()):
            own = slots[length]
            first, begin, each, offset = own[bisect_right(own, (rank, sequence, 0, 0)) - 1]
            turn, nth = divmod(rank - first, each)
            found.append((begin + turn, offset + nth * length))
        ids, offsets = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                                          ["sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "part"])
            .withColumn("at", placed("length", F.col("place") + F.col("before")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset"))


def packing_table(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return pack_documents(read_documents(spark, folder), default_tokenizer())


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents packed into sequences of at most 1024 ids."""
    return pack_documents(docs, default_tokenizer())
