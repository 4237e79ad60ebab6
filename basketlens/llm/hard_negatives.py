"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Vectors are turned into whole numbers, so scores are exact inner products and ties are
real ties. Every row keeps its norm and its angles to a few reference directions. By the
triangle inequality for angles, the angle between a row and an anchor lies between the
difference and the sum of their angles to a reference; times both norms, that bounds the
score. Only rows whose bounds reach into an anchor's open window are scored. The
references come from a bounded sample; they decide how much is skipped, never a result.

Anchors are taken in blocks of bounded size, each against all rows. A task keeps the best
few rows per anchor; Spark merges them.

Rows without an id, label or vector, or with a null or non-finite component, take no part.
Missing trailing components count as 0, scores beyond 2^56 as 2^56. Repeated rows count one by one, but a row with the
anchor's own id is never its partner; a repeated anchor is asked once, with its least label
and vector. An anchor without positives has no result, and an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

SCALE = 256
#: Positives per anchor, and negatives per positive.
POSITIVES = 5
NEGATIVES = 5
#: A negative scores between this percentage of the positive's score and the whole of it.
LEAST_PERCENT = 80
REFERENCES = 8
#: Rows that the reference directions are chosen from.
SAMPLE = 1024
#: Anchors that are held by every task at once.
ANCHORS = 1 << 15
#: Rows and anchors that are compared at once within a task.
ROWS = 2048
#: Scores below this are exact in doubles.
_EXACT = 2.0 ** 53
_MOST = 2 ** 56

_PACKED = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("width", pa.int32()), ("values", pa.binary())])
_PACKED_DDL = "ids binary, labels binary, width int, values binary"


class Vectors:
    """Rows with whole-number vectors, their norms and their angles to the references."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, references: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.norms = np.sqrt((values ** 2).sum(axis=1))
        width = min(values.shape[1], references.shape[1])
        cosines = values[:, :width] @ references[:, :width].T / np.maximum(self.norms, 1e-300)[:, None]
        self.cosines = np.clip(cosines, -1, 1)
        self.sines = np.sqrt(1 - self.cosines ** 2)

    def take(self, rows: np.ndarray) -> Vectors:
        part = object.__new__(Vectors)
        for name, value in vars(self).items():
            setattr(part, name, value[rows])
        return part

    def score_bounds(self, others: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row with each of ``others``, safe against rounding."""
        low, high = -np.inf, np.inf
        for k in range(self.cosines.shape[1]):
            even = np.outer(self.cosines[:, k], others.cosines[:, k])
            odd = np.outer(self.sines[:, k], others.sines[:, k])
            # cos(a - b) and cos(a + b). Beyond half a turn the sum says nothing.
            high = np.minimum(high, even + odd)
            turned = self.cosines[:, k][:, None] + others.cosines[:, k][None, :] < 0
            low = np.maximum(low, np.where(turned, -1.0, even - odd))
        size = np.outer(self.norms, others.norms)
        slack = 1e-6 * size + 1
        return low * size - slack, high * size + slack

    def scores(self, others: Vectors) -> np.ndarray:
        """Exact inner products of each row with each of ``others``."""
        width = min(self.values.shape[1], others.values.shape[1])
        a, b = self.values[:, :width], others.values[:, :width]
        if not a.size or not b.size:
            return np.zeros((len(a), len(b)), np.int64)
        if np.abs(a).max() * np.abs(b).max() * width < _EXACT:
            return (a @ b.T).astype(np.int64)
        whole = [[int(x) for x in row] for row in b]
        return np.array([[max(-_MOST, min(_MOST, sum(int(x) * y for x, y in zip(row, other)))) for other in whole]
                         for row in a], np.int64)


def usable(vector: str) -> Column:
    """Whether the vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def pack_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Blocks of rows (vec_id, label, embedding) with the components times ``scale``, rounded down."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                vectors = part.column("embedding")
                lengths = np.diff(vectors.offsets.to_numpy())
                width = int(lengths.max())
                values = np.zeros((len(lengths), width))
                values[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy() * scale)
                yield pa.RecordBatch.from_pylist(
                    [{"ids": part.column("vec_id").to_numpy().tobytes(), "width": width, "values": values.tobytes(),
                      "labels": part.column("label").to_numpy().tobytes()}], schema=_PACKED)

    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
            .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                    F.col("embedding").cast("array<double>"))
            .mapInArrow(blocks, _PACKED_DDL))


def unpack_vectors(packed: Iterable[dict], references: np.ndarray) -> Vectors:
    """The rows of one or more packed blocks."""
    packed = list(packed)
    width = max((p["width"] for p in packed), default=0)
    ids, labels = (np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(p[name], np.int64) for p in packed)])
                   for name in ("ids", "labels"))
    values = np.zeros((len(ids), width))
    start = 0
    for p in packed:
        part = np.frombuffer(p["values"]).reshape(-1, p["width"])
        values[start:start + len(part), :p["width"]] = part
        start += len(part)
    return Vectors(ids, labels, values, references)


def choose_references(rows: DataFrame, count: int = REFERENCES, sample: int = SAMPLE) -> np.ndarray:
    """Unit vectors far apart from each other, from the ``sample`` usable rows that a hash puts first."""
    some = pack_vectors(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
                        .orderBy(F.xxhash64("vec_id")).limit(sample)).collect()
    values = unpack_vectors([r.asDict() for r in some], np.zeros((0, 0))).values
    norms = np.sqrt((values ** 2).sum(axis=1))
    units = values[norms > 0] / norms[norms > 0][:, None]
    if not len(units):
        return np.zeros((1, values.shape[1]))
    # The first stands where most rows are, so that a crowd of like vectors has a reference close by.
    chosen = [int(((units @ units.T) > 0.9).sum(axis=1).argmax())]
    nearest = units @ units[chosen[0]]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


class Best:
    """The best few (score, id) per key; higher scores first, then smaller ids."""

    def __init__(self, keys: int, count: int):
        self.count = count
        self.held = np.zeros((3, 0), np.int64)
        #: The score that a new row must reach to be kept.
        self.needed = np.full(keys, -np.inf)

    def add(self, key: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        key, score, row = np.concatenate([self.held, [key, score, row]], axis=1)
        order = np.lexsort((row, -score, key))
        key, score, row = key[order], score[order], row[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        last = key[place == self.count - 1]
        self.needed[last] = score[place == self.count - 1]
        self.held = np.array([key, score, row])[:, place < self.count]


def find_positives(anchors: Vectors, blocks: Iterable[Vectors], count: int) -> Best:
    """Per anchor, the best rows of its own label."""
    best = Best(len(anchors.ids), count)
    for block in blocks:
        for label in np.intersect1d(anchors.labels, block.labels):
            rows = block.take(block.labels == label)
            for at in np.array_split(*_pieces(np.flatnonzero(anchors.labels == label))):
                some = anchors.take(at)
                _, high = some.score_bounds(rows)
                open_ = (high >= best.needed[at][:, None]) & (some.ids[:, None] != rows.ids[None, :])
                _score_open(best, at, some, rows, open_)
    return best


def find_negatives(anchors: Vectors, positives: np.ndarray, blocks: Iterable[Vectors], count: int,
                   least_percent: int) -> Best:
    """Per row (anchor's place, score) of ``positives``, the best rows of other labels within its window."""
    best = Best(len(positives), count)
    for block in blocks:
        for part in np.array_split(*_pieces(np.arange(len(positives)))):
            place, top = positives[part].T
            at, window = np.unique(place, return_inverse=True)
            some = anchors.take(at)
            low, high = some.score_bounds(block)
            bottom = np.maximum(np.ceil(top * (least_percent / 100)) - 1, best.needed[part])
            open_ = np.zeros(low.shape, bool)
            np.logical_or.at(open_, window, (high[window] >= bottom[:, None]) & (low[window] <= top[:, None]))
            open_ &= some.labels[:, None] != block.labels[None, :]
            rows, used = np.flatnonzero(open_.any(axis=0)), np.flatnonzero(open_.any(axis=1))
            if not len(rows):
                continue
            scores = np.full((len(at), len(rows)), np.iinfo(np.int64).min // 200)
            scores[used] = np.where(open_[np.ix_(used, rows)], some.take(used).scores(block.take(rows)), scores[used])
            for k in range(0, len(part), ROWS // 4):
                of = slice(k, k + ROWS // 4)
                found = scores[window[of]]
                fits = ((100 * found >= least_percent * top[of, None]) & (found <= top[of, None])
                        & (found >= best.needed[part[of]][:, None]))
                which, row = np.nonzero(fits)
                best.add(part[of][which], found[which, row], block.ids[rows[row]])
    return best


def _pieces(places: np.ndarray) -> tuple[np.ndarray, int]:
    return places, max(1, -(-len(places) // ROWS))


def _score_open(best: Best, at: np.ndarray, some: Vectors, rows: Vectors, open_: np.ndarray) -> None:
    """Score the rows that some anchor's bounds leave open, and keep the best."""
    wanted, used = np.flatnonzero(open_.any(axis=0)), np.flatnonzero(open_.any(axis=1))
    if not len(wanted):
        return
    scores = some.take(used).scores(rows.take(wanted))
    which, row = np.nonzero(open_[np.ix_(used, wanted)] & (scores >= best.needed[at[used]][:, None]))
    best.add(at[used][which], scores[which, row], rows.ids[wanted[row]])


def _search(packed: DataFrame, find, references: np.ndarray) -> DataFrame:
    """Run ``find`` over the blocks of each task; rows of key, score and id."""
    schema = pa.schema([("key", pa.int64()), ("score", pa.int64()), ("id", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (unpack_vectors([row], references) for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in find(blocks).held], schema=schema)

    return packed.mapInArrow(run, "key bigint, score bigint, id bigint")


def _merge(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows per key of all tasks, with their ``place`` from 1."""
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """Negatives for each anchor and each of its best ``positives``: columns vec_id, label, embedding are read.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    references = choose_references(rows)
    packed = materialize(pack_vectors(rows, scale))
    usable_anchors = rows.where(is_anchor & F.col("label").isNotNull() & usable("embedding"))
    anchors = materialize(usable_anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                          .select("vec_id", "row.*"))
    results = []
    for asked in _anchor_blocks(pack_vectors(anchors.repartition(max(1, -(-anchors.count() // ANCHORS))), scale)):
        results.append(_mine_block(packed, unpack_vectors(asked, references), references,
                                   positives, negatives, least_percent))
    empty = rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                  "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, results) if results else empty


def _anchor_blocks(packed: DataFrame) -> Iterator[list[dict]]:
    """The packed anchors, up to about ``ANCHORS`` at a time."""
    held: list[dict] = []
    for row in packed.toLocalIterator():
        held.append(row.asDict())
        if sum(len(p["ids"]) // 8 for p in held) >= ANCHORS:
            yield held
            held = []
    if held:
        yield held


def _mine_block(packed: DataFrame, anchors: Vectors, references: np.ndarray, positives: int, negatives: int,
                least_percent: int) -> DataFrame:
    """``mine_hard_negatives`` for one block of anchors."""
    spark = packed.sparkSession
    held = spark.sparkContext.broadcast(anchors)
    found = _merge(_search(packed, lambda blocks: find_positives(held.value, blocks, positives), references), positives)
    pairs = np.array([(r.key, r.score, r.id) for r in found.orderBy("key", "place").collect()], np.int64).reshape(-1, 3)
    windows = spark.sparkContext.broadcast(pairs[:, :2])
    best = _merge(_search(packed, lambda blocks: find_negatives(held.value, windows.value, blocks, negatives, least_percent),
                          references), negatives)
    named = pa.table({"key": np.arange(len(pairs)), "anchor_id": anchors.ids[pairs[:, 0]], "positive_id": pairs[:, 2],
                      "positive_score": pairs[:, 1]})
    # At most ``positives`` rows per anchor of the block.
    return (best.join(F.broadcast(spark.createDataFrame(named)), "key")
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
