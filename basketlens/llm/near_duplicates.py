"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Each distinct shingle of a text sends out arrivals of a Poisson process, all at one
rate however often it occurs; every register of the signature keeps the shingle
that arrives first. Two registers agree with a probability equal to the Jaccard
similarity of the shingle sets, by which links are judged as well. A shingle stops
once its next arrival comes after the latest register, so long texts cost about one
arrival per shingle.

Texts with equal sets are one node from the start. Of the nodes that agree with it on
a band, each is compared with the one that has most company over all its buckets, and
of those that share a rare shingle, again with the one that has most company. So a group of near copies needs two comparisons per member and no pairs
among them. Links between the groups found so are completed by an exact join on rare
shingles, so that none depends on chance or on the size of a bucket: pages of one
template, each a little too different from the others, still find their true copies.

Null text has no words; texts without words are copies of each other. Repeated rows
stay. A class is named by its least doc_id (null if it has none). Very long texts make
long sets, one of which must fit in a task. Tables without rows stay so.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.documents import read_documents, source_of, unused_name
from basketlens.llm.shingles import SHINGLE_WORDS, mix
from basketlens.llm.similar_sets import count_levels, group_sets, rare_shingles
from basketlens.session import materialize

SIMILARITY_PERCENT = 80
#: A pair of similarity 0.8 agrees on a band with a chance of 0.998; the exact join finds the others.
BANDS = 12
ROWS = 4


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` registers per set of shingle hashes; empty sets keep zeros."""
    shingle = np.concatenate([np.zeros(0, np.uint64), *sets])
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    first = np.full(len(sets) * size, np.inf)
    holder = np.zeros(len(sets) * size, np.uint64)
    last = np.full(len(sets), np.inf)
    time = np.zeros(len(shingle))
    turn = 0
    while len(shingle):
        turn += 1
        draw = mix(shingle + np.uint64(turn * 0xD1342543DE82EF95 % 2 ** 64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53)
        place = text * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        holder[place[won]] = shingle[won]
        changed = np.unique(text[won])
        last[changed] = first.reshape(-1, size)[changed].max(axis=1)
        on = time < last[text]
        shingle, text, time = shingle[on], text[on], time[on]
    return holder.reshape(-1, size)


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set of shingle hashes, with a hash for each band of its signature."""
    grouped = signatures(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
    hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
    for k in range(ROWS):
        hashes = mix(hashes * np.uint64(31) + grouped[:, :, k])
    return hashes


def likely_pairs(sets: DataFrame) -> DataFrame:
    """Each node ``a`` with ``b``, the node with most company among those that share one of its ``buckets``."""
    # One shuffle by bucket serves the removal of repeats and all sums over buckets.
    members = sets.select("node", F.explode("buckets").alias("bucket")).repartition("bucket").distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(sizes, "bucket"))
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    ranked = members.join(company, "node").select("bucket", "node", F.struct("company", "node").alias("rank"))
    hubs = ranked.groupBy("bucket").agg(F.max("rank").alias("hub"))
    return (ranked.join(hubs, "bucket").groupBy("node").agg(F.max("hub").alias("hub"))
            .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a <> b"))


def classify_documents(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, ``source``, ``class_id``, the least doc_id of its near copies, and ``component``.

    ``source`` is a hash of doc_id and text. ``component`` tells classes apart that have the same doc_id as their
    least, or none.
    """
    sets = materialize(rare_shingles(docs, count_levels(docs, SHINGLE_WORDS), SHINGLE_WORDS, percent, band_hashes))
    groups = group_sets(docs, sets, SHINGLE_WORDS, percent, likely=likely_pairs(sets))
    rows = (sets.select("doc_id", "source", "node").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    names = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "component").select("doc_id", "source", "class_id", "component")


def near_duplicates_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return classify_documents(read_documents(spark, folder)).select("doc_id", "class_id")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies, and of each class the one with the least doc_id."""
    id_, source = unused_name(docs, "id"), unused_name(docs, "source_hash")
    kept = (classify_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .groupBy("component").agg(F.first("class_id").alias(id_), F.min("source").alias(source)).drop("component"))
    return (docs.withColumn(source, source_of(docs)).alias("d")
            .join(kept.alias("k"), F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col(f"d.{source}") == F.col(f"k.{source}")))
            .select("d.*").dropDuplicates(["doc_id", source]).drop(source))
