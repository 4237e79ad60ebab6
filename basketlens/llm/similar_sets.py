"""Groups of documents whose sets of word shingles overlap almost wholly: an exact join in Jaccard's metric space.

Jaccard distance (1 - similarity) obeys the triangle inequality. Texts without a common shingle
all lie at distance 1, where pivots tell nothing apart; so sets first meet in regions, one for
each rare shingle. If every set offers a little more than the share of its rarest shingles by
which linked sets may differ, each linked pair meets in at least one region.

Within the regions distances do tell sets apart:

* Each set is compared with one pivot, the set with most company in its regions. Sets linked to
  the same pivot are connected already and never meet each other again.
* What is left are sets of different groups in one region. A region with many of them gets several
  pivots. Every set goes to its nearest pivot's Voronoi region, and also to each other whose pivot is
  at most twice the linking distance further away; by the triangle inequality, linked sets then still
  meet. The new regions are split in the same way until they are small or stop shrinking.
* In small regions, sets are compared unless their distances to a common pivot differ too much, or
  the region's shingle stands so late in both orders that too few can be shared from there on, or
  they share too few of their rare shingles. Only then are their texts read again.

How common a shingle is comes from counts of hash slots over all documents. They only order the
shingles; a slot shared by chance costs time, not links.

Words are the runs between ASCII white space, A-Z in lower case. A text with fewer words than a
shingle has one shingle, all its words. Texts without words, null ones too, have no shingle and no
links. Documents with equal sets are linked. A group is named by its least doc_id (null if it has
none); repeated rows stay. Very long texts make long sets, one of which must fit in a task. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketlens.llm.chunks import text_chunks, texts_of
from basketlens.llm.components import connected_components
from basketlens.llm.documents import read_documents, source_of
from basketlens.llm.shingles import distinct_shingles, mix, words_of
from basketlens.session import materialize

SHINGLE_WORDS = 4
#: Least similarity of linked sets, in percent.
SIMILARITY_PERCENT = 85
#: Pivots of a region that is split, and the sets outside its largest group that it may hold unsplit.
PIVOTS = 8
SMALL_REGION = 64
#: Hash slots that count how many documents hold a shingle, and the pieces they are added up in.
SLOTS = 1 << 20
PIECES = 64
#: Most rows of two or three numbers that every executor gets whole (about 100 MB).
SENT_ROWS = 1 << 22


def packed_shingles(texts: list[str], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, a number that equal sets share, and the sorted hashes of its shingles."""
    hashes, text = distinct_shingles([words_of(t) for t in texts], width)
    order = np.lexsort((hashes, text))
    hashes, cuts = hashes[order], np.searchsorted(text, np.arange(len(texts) + 1))
    # Two sums of scattered hashes: equal for equal sets, whatever their order.
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes))]
    more = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    nodes = mix(sums[cuts[1:]] - sums[cuts[:-1]]) ^ (more[cuts[1:]] - more[cuts[:-1]])
    for node, a, b in zip(nodes.view(np.int64).tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        yield node, hashes[a:b]


def count_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each hash slot of shingles, the number of documents that hold one, on a scale of quarter powers of two."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in text_chunks(batches):
            hashes, _ = distinct_shingles([words_of(t) for t in texts_of(batch)], width)
            counts += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_pydict(
            {"task": pa.array([TaskContext.get().partitionId() >> 10] * PIECES, pa.int32()),
             "piece": pa.array(range(PIECES), pa.int32()),
             "counts": pa.array([c.tobytes() for c in counts.reshape(PIECES, -1)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts"))
        return table.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    ddl = "task int, piece int, counts binary"
    # In two steps, so that no group adds up more than about a thousand tasks.
    pieces = (docs.select(F.col("text").cast("string")).mapInArrow(count, ddl).groupBy("task", "piece").applyInArrow(add, ddl)
              .groupBy("piece").applyInArrow(add, ddl).orderBy("piece").collect())
    counts = np.frombuffer(b"".join(p.counts for p in pieces) or bytes(8 * SLOTS), np.int64)
    return (4 * np.log2(counts + 1.0)).astype(np.uint8)


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists of these lengths, cut from ``values`` in turn."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(values.view(np.int64)))


def rare_shingles(docs: DataFrame, levels: np.ndarray, width: int, percent: int,
                  sketch: Callable[[list[np.ndarray]], np.ndarray] | None = None) -> DataFrame:
    """Per document: doc_id, ``source``, ``node``, equal for equal sets, ``n`` shingles and the ``regions`` of its set.

    The rarest shingle comes first. A task lists the regions of equal sets once, and with them the ``buckets``
    if ``sketch`` is given, which turns sets into one row of bucket numbers each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.int64()), ("node", pa.int64()), ("n", pa.int64()),
                        ("regions", pa.list_(pa.int64())), ("buckets", pa.list_(pa.int64()))])
    held = docs.sparkSession.sparkContext.broadcast(levels)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_chunks(batches):
            out, fresh = [], []
            for node, hashes in packed_shingles(texts_of(batch), width):
                n, offered = len(hashes), 0
                if n and node not in seen:
                    seen.add(node)
                    fresh.append(hashes)
                    offered = n - -(-percent * n // 100) + 1
                    hashes = hashes[np.lexsort((hashes, held.value[hashes % np.uint64(SLOTS)]))]
                out.append((node, n, hashes[:offered]))
            lengths = np.array([len(r[2]) for r in out])
            buckets = sketch(fresh) if sketch else np.zeros((len(fresh), 0), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"),
                 *(pa.array([r[k] for r in out], schema.types[k + 2]) for k in range(2)),
                 _lists(lengths, np.concatenate([r[2] for r in out])),
                 _lists((lengths > 0) * buckets.shape[1], buckets.ravel())], schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), source_of(docs).alias("source"), F.col("text").cast("string"))
            .mapInArrow(rows, "doc_id bigint, source bigint, node bigint, n bigint, regions array<bigint>, buckets array<bigint>"))


def sent_to_all(keys: DataFrame) -> DataFrame:
    """Written rows of a few numbers, marked for broadcast if there are at most ``SENT_ROWS``; more are shuffled."""
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The packed shingle hashes ``shingles`` of each of ``nodes``, from the text that ``source`` names."""
    schema = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("shingles", pa.binary())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [(node, len(hashes), hashes.tobytes()) for node, hashes in packed_shingles(texts_of(batch), width)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], schema.types[k]) for k in range(3)],
                                             schema=schema)

    return (docs.select(source_of(docs).alias("source"), F.col("text").cast("string"))
            .join(sent_to_all(nodes), "source", "left_semi").dropDuplicates(["source"]).select("text")
            .mapInArrow(rows, "node bigint, n bigint, shingles binary"))


@F.arrow_udf(LongType())
def common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Hashes that two packed sets share."""
    return pa.array([len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                                        assume_unique=True)) for a, b in zip(left, right)], pa.int64())


class Measure:
    """Compares pairs of nodes by their whole sets, read from ``docs`` for the nodes that occur."""

    def __init__(self, docs: DataFrame, sources: DataFrame, width: int):
        self.docs, self.sources, self.width = docs, sources, width

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with their number of ``shared`` and of ``all`` shingles."""
        pairs = sent_to_all(materialize(pairs.select("a", "b")))
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = materialize(self.sources.join(nodes, "node", "left_semi").select("source"))
        unique = materialize(shingle_sets(self.docs, wanted, self.width))
        a, b = (unique.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}"))
                for x in "ab")
        return (a.join(pairs, "a").join(b.join(pairs, "b", "left_semi"), "b").withColumn("shared", common("set_a", "set_b"))
                .withColumn("all", F.col("n_a") + F.col("n_b") - F.col("shared")).drop("n_a", "n_b", "set_a", "set_b"))


def share_enough(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that may be linked, given how many of their rare shingles they share.

    One of the two orders of rare shingles ends first. What the pair shares up to there is a
    shared region; what it shares later can't be more than the rest of that set.
    """
    pairs = sent_to_all(materialize(pairs))
    a = members.select(F.col("node").alias("a"), "region", F.col("n").alias("n_a"))
    b = members.select(F.col("node").alias("b"), "region", F.col("n").alias("n_b"))
    both = a.join(pairs, "a").join(b.join(pairs, "b", "left_semi"), ["b", "region"])
    rest = F.ceil(percent * F.greatest("n_a", "n_b") / 100) - 1
    most = F.col("regions") + rest
    return (both.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("regions"))
            .where(100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b"))


def linked(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * F.col("all")


def may_link(n_a: Column, place_a: Column, n_b: Column, place_b: Column, percent: int) -> Column:
    """Whether sets can be linked whose first shared shingle, counted from the rarest, stands at these places."""
    shared = F.least(n_a - place_a, n_b - place_b)
    return 100 * shared >= percent * (n_a + n_b - shared)


def distance() -> Column:
    return 1 - F.col("shared") / F.col("all")


def open_regions(members: DataFrame) -> DataFrame:
    """Members of regions with several groups, with the region's largest group ``main`` and the number ``others`` beside it."""
    groups = members.groupBy("region", "component").agg(F.count("*").alias("size"))
    regions = (groups.groupBy("region").agg(F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("top"))
               .select("region", F.col("top.component").alias("main"), (F.col("total") - F.col("top.size")).alias("others"),
                       "total").where("others > 0"))
    return members.join(regions, "region")


def split_regions(members: DataFrame, measure: Measure, percent: int) -> tuple[DataFrame, DataFrame]:
    """Voronoi regions of the members of open regions, and the links found on the way.

    The new members keep their distance ``far`` to the region's pivot, and ``parent``, the size of the region before.
    ``home`` marks the one region of the nearest pivot, where a set meets all that it may be linked to.
    """
    reach = 1 - percent / 100
    by_hash = Window.partitionBy("region").orderBy(F.xxhash64("node"))
    pivots = (members.groupBy("region", "component").agg(F.min("node").alias("node"))
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= PIVOTS)
              .select("region", F.col("node").alias("b")))
    every = members.join(pivots, "region").withColumnRenamed("node", "a")
    known = materialize(measure(every.select("a", "b").distinct()))
    cells = every.join(known, ["a", "b"]).withColumn("far", distance())
    least = F.min("far").over(Window.partitionBy("region", "a"))
    # A margin for rounding in the distances.
    cells = cells.withColumn("least", least).where(F.col("far") <= F.col("least") + 2 * reach + 1e-9)
    cells = cells.select(F.xxhash64("region", "b").alias("region"), F.col("a").alias("node"), "n", "place", "component",
                         "far", F.col("total").alias("parent"), (F.col("home") & (F.col("far") == F.col("least"))).alias("home"))
    return materialize(cells), known.where(linked(percent)).select("a", "b")


def pairs_within(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups in one region that may be linked, seen from the home of the lesser node."""
    one = members.where("component <> main").select("region", *(F.col(c).alias(f"{c}_a") for c in _MEMBER))
    two = members.select("region", "main", *(F.col(c).alias(f"{c}_b") for c in _MEMBER))
    met = one.join(two, "region").where("component_a <> component_b AND (component_b = main OR node_a < node_b)")
    sizes = may_link(F.col("n_a"), F.col("place_a"), F.col("n_b"), F.col("place_b"), percent)
    home = F.when(F.col("node_a") < F.col("node_b"), F.col("home_a")).otherwise(F.col("home_b"))
    window = F.abs(F.col("far_a") - F.col("far_b")) <= 1 - percent / 100 + 1e-9
    return met.where(sizes & window & home).select(F.least("node_a", "node_b").alias("a"),
                                            F.greatest("node_a", "node_b").alias("b")).distinct()


_MEMBER = ("node", "n", "place", "component", "far", "home")


def pivot_pairs(members: DataFrame, company: DataFrame, percent: int) -> DataFrame:
    """Each node ``a`` with ``b``, the pivot with most company of its regions that it may be linked to."""
    ranked = members.join(company, "node").select("region", "node", F.struct("company", "node", "n", "place").alias("rank"))
    pivots = ranked.groupBy("region").agg(F.max("rank").alias("pivot"))
    return (ranked.join(pivots, "region")
            .where(may_link(F.col("rank.n"), F.col("rank.place"), F.col("pivot.n"), F.col("pivot.place"), percent))
            .groupBy("node").agg(F.max("pivot").alias("pivot"))
            .select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).where("a <> b"))


def group_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int, small: int = SMALL_REGION,
               *, likely: DataFrame | None = None) -> DataFrame:
    """Nodes of ``sets`` that are linked to others, with the least node they reach as ``component``.

    Each set is first compared with its pivot, and with those that the pairs (a, b) in ``likely`` give it.
    """
    # One shuffle by region serves the removal of repeats and the search for a set of like size.
    by_size = Window.partitionBy("region").orderBy("n")
    rare = materialize(
        sets.select("node", "n", F.posexplode("regions").alias("place", "region")).repartition("region").distinct()
        .withColumn("smaller", F.lag("n").over(by_size)).withColumn("larger", F.lead("n").over(by_size))
        .where((100 * F.col("smaller") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("larger")))
        .drop("smaller", "larger"))
    members = rare
    company = (members.join(members.groupBy("region").agg(F.count("*").alias("size")), "region")
               .groupBy("node").agg(F.sum("size").alias("company")))
    sources = materialize(sets.groupBy("node").agg(F.min("source").alias("source")).join(company, "node", "left_semi"))
    measure = Measure(docs, sources, width)

    first = pivot_pairs(members, company, percent)
    if likely is not None:
        first = first.unionByName(likely).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(measure(share_enough(first, rare, percent)).where(linked(percent)).select("a", "b"))
    members = members.withColumn("far", F.lit(0.0)).withColumn("parent", F.lit(None).cast("bigint")).withColumn("home", F.lit(True))
    while True:
        groups = connected_components(links)
        members = materialize(open_regions(
            members.drop("component", "main", "others", "total").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))))
        # A region that a split has hardly made smaller is compared as it is.
        done = (F.col("others") <= small) | F.coalesce(F.col("total") > 0.9 * F.col("parent"), F.lit(False))
        met = measure(share_enough(pairs_within(members.where(done), percent), rare, percent)).where(linked(percent)).select("a", "b")
        links = links.unionByName(materialize(met))
        members = members.where(~done)
        if members.isEmpty():
            return connected_components(links)
        members, more = split_regions(members, measure, percent)
        links = links.unionByName(more)


def group_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id that links lead to."""
    sets = materialize(rare_shingles(docs, count_levels(docs, width), width, percent))
    groups = group_sets(docs, sets, width, percent)
    rows = sets.select("doc_id", "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (rows.join(names, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_sets_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group."""
    return group_documents(read_documents(spark, folder))
