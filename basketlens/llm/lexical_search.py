"""Ranked search for words: the documents that fit each query best, by Block-Max MaxScore.

``build_index`` cuts the documents into shards. A shard lists, for every term, the documents
that hold it, in compressed blocks; beside each block stand its highest count and the length
of its shortest document. Together they bound every score in the block.

``search_index`` walks each shard for each query in ranges of documents. The score of the
worst of the best documents so far splits the query's terms: those whose bounds together stay
below it can't make a result alone. So only documents in the other, essential, lists are
candidates. They meet the remaining lists in turn, and block bounds reject most of them before
a block is decompressed. The shards' best documents are merged at the end.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A term's
weight is floor(1000 ln((2N + 2) / (2 df + 1))); a document that holds it tf times scores
weight * (10^9 tf div (1000 tf + 20 m)), where m = 50 + 50 n N div L grows with its length n.
N documents have terms, L in all. Scores are whole numbers. Documents without terms are never
found and don't count; queries without terms find nothing. Equal scores go by doc_id, with
missing ids last; repeated rows are ranked one by one. Repeated queries are answered each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.chunks import text_chunks
from basketlens.llm.documents import read_benchmark, read_documents
from basketlens.llm.shingles import hash_words
from basketlens.session import fresh_dir, materialize

RESULTS = 50
#: Documents per block of a list.
BLOCK = 128
#: A shard is closed once its texts reach this size.
SHARD_BYTES = 16 << 20
#: Documents that a query looks at before its threshold is raised.
RANGE = 4096
#: Queries that every task holds at once.
QUERIES = 4096

#: A row is a block of one term, or with ``term`` null the shard's documents: their ids and lengths.
INDEX = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                   ("size", pa.int32()), ("most", pa.int64()), ("shortest", pa.int64()), ("widths", pa.int32()),
                   ("payload", pa.binary())])
INDEX_DDL = ("shard bigint, term bigint, first int, last int, size int, most bigint, shortest bigint, widths int, "
             "payload binary")
_APART = bytes.maketrans(
    bytes(range(128)), bytes(c if chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_APART).split()


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.r_[0, ends].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bytes_for(largest: np.ndarray) -> np.ndarray:
    """Whole bytes that hold each number."""
    return 1 + (largest > 0xFF) + (largest > 0xFFFF) + (largest > 0xFFFFFF)


def pack_shard(shard: int, ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    """The index rows of one shard."""
    lengths = np.array([len(t) for t in texts], np.int64)
    terms = hash_words(texts).view(np.int64)
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], np.repeat(np.arange(len(texts)), lengths)[order]
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])][:len(terms)])
    counts = np.diff(np.r_[new, len(terms)])
    terms, docs = terms[new], docs[new]

    head = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
    place = np.arange(len(terms)) - np.repeat(head, np.diff(np.r_[head, len(terms)]))
    start = np.flatnonzero(place % BLOCK == 0)
    size = np.diff(np.r_[start, len(terms)])
    if len(start):
        most, shortest = np.maximum.reduceat(counts, start), np.minimum.reduceat(lengths[docs], start)
    else:
        most = shortest = np.zeros(0, np.int64)
    first, last = docs[start], docs[start + size - 1]
    gap_bytes, count_bytes = _bytes_for(last - first), _bytes_for(most)
    width = gap_bytes + count_bytes
    at = np.cumsum(np.repeat(width, size)) - np.repeat(width, size)
    data = np.zeros(int((width * size).sum()), np.uint8)
    for value, wide, shift in ((docs - np.repeat(first, size), np.repeat(gap_bytes, size), 0),
                               (counts, np.repeat(count_bytes, size), np.repeat(gap_bytes, size))):
        for k in range(4):
            on = wide > k
            data[(at + shift + k)[on]] = (value[on] >> (8 * k)) & 0xFF
    blocks = pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(start), shard)), pa.array(terms[start]), pa.array(first.astype(np.int32)),
         pa.array(last.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(most), pa.array(shortest),
         pa.array((gap_bytes * 8 + count_bytes).astype(np.int32)), _binary(data, np.cumsum(width * size))], schema=INDEX)
    known = np.array([i is not None for i in ids])
    payload = np.array([[i or 0 for i in ids], known, lengths], np.int64).tobytes()
    documents = pa.RecordBatch.from_pylist(
        [{"shard": shard, "size": int((lengths > 0).sum()), "most": int(lengths.sum()), "payload": payload}], schema=INDEX)
    return pa.Table.from_batches([blocks, documents]).combine_chunks().to_batches()[0]


def build_index(docs: DataFrame, path: str) -> None:
    """Write the index of ``docs`` (doc_id, text) to ``path``."""

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[list[bytes]] = []
        size = 0
        for batch in text_chunks(batches):
            ids += batch.column("doc_id").to_pylist()
            texts += [terms_of(t) for t in batch.column("text").to_pylist()]
            size += batch.column("text").nbytes
            if size >= SHARD_BYTES:
                yield pack_shard(number, ids, texts)
                number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pack_shard(number, ids, texts)

    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .mapInArrow(shards, INDEX_DDL).write.parquet(path))


class Postings:
    """The blocks of one term in a shard."""

    def __init__(self, rows: dict[str, np.ndarray], payloads: pa.Array, start: int, stop: int, weight: int, shard: Shard):
        for name in ("first", "last", "size", "widths"):
            setattr(self, name, rows[name][start:stop])
        self.payloads, self.start, self.weight, self.shard = payloads, start, weight, shard
        self.bounds = weight * shard.impact(rows["most"][start:stop], rows["shortest"][start:stop])
        self.bound = int(self.bounds.max())
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's documents and their scores for this term."""
        if block not in self.open:
            wide, narrow = divmod(int(self.widths[block]), 8)
            raw = np.frombuffer(self.payloads[self.start + block].as_buffer(), np.uint8)
            raw = raw.reshape(-1, wide + narrow).astype(np.int64)
            docs = self.first[block] + sum(raw[:, k] << 8 * k for k in range(wide))
            counts = sum(raw[:, wide + k] << 8 * k for k in range(narrow))
            self.open[block] = docs, self.weight * self.shard.impact(counts, self.shard.lengths[docs])
        return self.open[block]


class Shard:
    """A shard's lists of the queried terms, ready for search."""

    def __init__(self, table: pa.Table, weights: dict[int, int], documents: int, words: int):
        self.documents, self.words = documents, words
        table = table.sort_by([("term", "ascending"), ("first", "ascending")]).combine_chunks()  # null terms come last
        ids, known, self.lengths = np.frombuffer(table.column("payload")[-1].as_py(), np.int64).reshape(3, -1)
        self.ids = [i if k else None for i, k in zip(ids.tolist(), known.tolist())]
        self.order = np.empty(len(ids), np.int64)
        self.order[np.lexsort((ids, 1 - known))] = np.arange(len(ids))
        table = table.slice(0, len(table) - 1)
        terms = table.column("term").to_numpy()
        rows = {name: table.column(name).to_numpy() for name in ("first", "last", "size", "most", "shortest", "widths")}
        payloads = table.column("payload").combine_chunks()
        payloads = payloads.chunk(0) if isinstance(payloads, pa.ChunkedArray) and len(terms) else payloads
        heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
        self.lists = {int(terms[a]): Postings(rows, payloads, a, b, weights[int(terms[a])], self)
                      for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(terms)])}

    def impact(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds per unit of weight; grows with its count, falls with the document's length."""
        m = 50 + (50 * lengths * self.documents) // self.words
        return (1_000_000_000 * counts) // (1000 * counts + 20 * m)

    def search(self, terms: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents and their scores."""
        lists = sorted((self.lists[t] for t in terms if t in self.lists), key=lambda x: x.bound)
        below = np.cumsum([0, *(x.bound for x in lists)])  # what the lists before each one can add together
        docs, scores, threshold = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for start in range(0, len(self.ids), RANGE):
            essential = int(np.searchsorted(below[1:], threshold))
            if essential == len(lists):
                break
            found, total = self._search_range(lists, below, essential, start, threshold)
            docs, scores = np.r_[docs, found], np.r_[scores, total]
            best = np.lexsort((self.order[docs], -scores))[:count]
            docs, scores = docs[best], scores[best]
            if len(docs) == count:
                threshold = int(scores[-1])
        return docs, scores

    def _search_range(self, lists: list[Postings], below: np.ndarray, essential: int, start: int,
                      threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``start`` on, up to the range's end, that reach the threshold."""
        total = np.zeros(min(RANGE, len(self.ids) - start), np.int64)
        end = start + len(total)
        for x in lists[essential:]:
            for block in range(np.searchsorted(x.last, start), np.searchsorted(x.first, end)):
                docs, scores = x.read(block)
                if docs[0] < start or docs[-1] >= end:
                    inside = (docs >= start) & (docs < end)
                    docs, scores = docs[inside], scores[inside]
                total[docs - start] += scores
        docs = np.flatnonzero(total) + start
        for i in range(essential - 1, -1, -1):
            docs = docs[total[docs - start] + below[i + 1] >= threshold]
            if not len(docs):
                break
            x = lists[i]
            block = np.searchsorted(x.last, docs)
            held = block < len(x.last)
            held[held] = x.first[block[held]] <= docs[held]
            bound = np.zeros(len(docs), np.int64)
            bound[held] = x.bounds[block[held]]
            alive = total[docs - start] + bound + below[i] >= threshold
            docs, block = docs[alive], block[alive & held]
            for b in np.unique(block):
                at, scores = x.read(int(b))
                inside = (at >= start) & (at < end)
                total[at[inside] - start] += scores[inside]
        return docs[total[docs - start] >= threshold], total[docs[total[docs - start] >= threshold] - start]


def search_index(index: DataFrame, queries: DataFrame, count: int = RESULTS) -> DataFrame:
    """The ``count`` best documents for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score."""
    documents, words = index.where("term IS NULL").agg(F.sum("size"), F.sum("most")).first()
    asked: list[tuple[int | None, list[int]]] = []
    results = []
    for row in queries.select("item_id", "text").toLocalIterator():
        asked.append((row.item_id, np.unique(hash_words([terms_of(row.text)]).view(np.int64)).tolist()))
        if len(asked) == QUERIES:
            results.append(materialize(_search_block(index, asked, documents, words, count)))
            asked = []
    results.append(_search_block(index, asked, documents or 0, words or 0, count))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search_block(index: DataFrame, asked: list[tuple[int | None, list[int]]], documents: int, words: int,
                  count: int) -> DataFrame:
    """``search_index`` for a bounded number of queries, which every task holds."""
    spark = index.sparkSession
    terms = sorted({t for _, of in asked for t in of})
    wanted = F.broadcast(spark.createDataFrame(pa.table({"term": pa.array(terms, pa.int64())})))
    lists = index.join(wanted, "term", "left_semi")
    weights = {r.term: math.floor(1000 * math.log((2 * documents + 2) / (2 * r.df + 1)))
               for r in lists.groupBy("term").agg(F.sum("size").alias("df")).collect()}
    held = spark.sparkContext.broadcast((asked, weights))
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(table: pa.Table) -> pa.Table:
        asked, weights = held.value
        shard = Shard(table, weights, documents, words)
        rows = [(n, shard.ids[d], s) for n, (_, of) in enumerate(asked)
                for d, s in zip(*(x.tolist() for x in shard.search(of, count)))]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []), schema.types)],
                                    schema=schema)

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(asked)), pa.int32()),
                                            "item_id": pa.array([i for i, _ in asked], pa.int64())}))
    return (lists.unionByName(index.where("term IS NULL AND most > 0")).groupBy("shard")
            .applyInArrow(search, "query int, doc_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_search_table(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    path = fresh_dir(spark, "search-index")
    build_index(read_documents(spark, folder), path)
    return search_index(spark.read.schema(INDEX_DDL).parquet(path), read_benchmark(spark, folder))
