"""Find benchmark passages in documents by winnowed fingerprints.

From every ten-word window of a text, the smallest hash of its four-word grams is
kept. Equal windows keep equal grams, so any shared passage of ten words or more
leaves a shared fingerprint. Joined fingerprints name the items that may lie in a
document; there the hits are extended to whole windows and compared word by word,
so hash collisions never count.

Words are runs of letters, digits and characters beyond ASCII, in lower case (A-Z
only). Items of one to nine words count as one window of that length; items and
documents without words match nothing, null texts have no words. Repeated rows
are judged one by one. An item without an id marks words but is not listed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.documents import read_benchmark, read_documents, unused_name

WINDOW = 10
GRAM = 4


def words_of(text: str) -> Column:
    """The words of column ``text``, in order and in their own case."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.array_remove(F.split(whole, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def lower_words(words: str) -> Column:
    """The words with A-Z in lower case, and only these."""
    return F.transform(words, lambda w: F.translate(w, string.ascii_uppercase, string.ascii_lowercase))


def fingerprints(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with one row per winnowed hash ``h`` of the column ``words``.

    The hashes ignore the case of all letters, which only adds candidates. Each
    step is a projection of its own, so that an array is computed once and not
    again for each of its elements.
    """
    span = WINDOW - GRAM + 1
    grams = ", ".join(f"get(hashes, i + {k})" for k in range(1, GRAM))
    window = ", ".join(f"get(grams, i + {k})" for k in range(1, span))
    return (texts.select(*keep, F.expr("transform(words, w -> xxhash64(lower(w))) AS hashes"))
            .select(*keep, F.expr(
                f"transform(slice(hashes, 1, greatest(size(hashes) - {GRAM - 1}, 0)), "
                f"(x, i) -> xxhash64(x, {grams})) AS grams"))
            .select(*keep, F.expr(
                f"explode(array_distinct(transform(slice(grams, 1, greatest(size(grams) - {span - 1}, 0)), "
                f"(x, i) -> least(x, {window})))) AS h")))


def short_windows(texts: DataFrame, keep: list[str], lengths: list[int]) -> DataFrame:
    """As ``fingerprints``, with every window of each of the few ``lengths``."""
    runs = ", ".join(
        f"transform(slice(words, 1, greatest(size(words) - {n - 1}, 0)), (x, i) -> "
        f"xxhash64({', '.join(f'lower(get(words, i + {k}))' for k in range(n))}))" for n in lengths)
    return texts.select(*keep, F.expr(f"explode(array_distinct(flatten(array({runs})))) AS h"))


def window_text(words: str, start: str, length: str) -> str:
    """SQL for up to ten words from ``start`` on, joined by spaces."""
    rest = ", ".join(f"if({k} < {length}, get({words}, {start} + {k}), null)" for k in range(1, WINDOW))
    return f"concat_ws(' ', get({words}, {start}), {rest})"


def find_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Per document id, the items that share a fingerprint with it, each with its windows."""
    items = items.select("item_id", "words", F.least(F.size("words"), F.lit(WINDOW)).alias("n")).where("n > 0")
    long, short = items.where(F.col("n") == WINDOW), items.where(F.col("n") < WINDOW)
    keep = ["item_id", "n", "words"]
    found = fingerprints(texts, ["id"]).join(fingerprints(long, keep), "h").select("id", *keep)
    # At most nine lengths.
    lengths = sorted(r[0] for r in short.select("n").distinct().collect())
    if lengths:
        found = found.unionByName(short_windows(texts, ["id"], lengths)
                                  .join(short_windows(short, keep, lengths), "h").select("id", *keep))
    windows = F.expr(f"transform(sequence(0, size(words) - n), i -> {window_text('words', 'i', 'n')})")
    return (found.distinct().withColumn("words", lower_words("words"))
            .groupBy("id").agg(F.collect_list(F.struct("item_id", "n", windows.alias("windows"))).alias("found")))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, n_items and the sorted item ids ``items``."""
    texts = docs.select(F.col("doc_id").alias("id"), words_of("text").alias("words"))
    items = benchmark.select("item_id", words_of("text").alias("words"))
    id_, found, words, lower, hits = (unused_name(docs, name) for name in ("id", "found", "words", "lower", "hits"))
    candidates = find_candidates(texts, items).toDF(id_, found)
    joined = (docs.join(candidates, F.col("doc_id").eqNullSafe(F.col(id_)), "left").drop(id_)
              .withColumn(words, words_of("text"))
              .withColumn(lower, F.when(F.col(found).isNotNull(), lower_words(words))))
    places = (f"transform(filter(sequence(0, greatest(size({lower}) - a.n, 0)), i -> "
              f"array_contains(a.windows, {window_text(lower, 'i', 'a.n')})), "
              "i -> struct(i AS first, i + a.n - 1 AS last, a.item_id AS item_id))")
    return (joined.withColumn(hits, F.expr(f"flatten(transform(coalesce({found}, array()), a -> {places}))"))
            .withColumn(into, F.expr(
                f"struct(bigint(size({words})) AS n_words, "
                f"bigint(size(array_distinct(flatten(transform({hits}, h -> sequence(h.first, h.last)))))) AS n_hit, "
                f"array_sort(array_distinct(filter(transform({hits}, h -> string(h.item_id)), "
                "i -> i IS NOT NULL))) AS items)"))
            .drop(found, words, lower, hits))


def contamination_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark windows, and the items they come from."""
    marked = mark_contamination(read_documents(spark, folder).select("doc_id", "text"), read_benchmark(spark, folder))
    c = F.col("contamination")
    return marked.select("doc_id", c.n_words.alias("n_words"), c.n_hit.alias("n_hit"),
                         F.size(c["items"]).cast("bigint").alias("n_items"),
                         F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
                         (c.n_hit > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no window of a benchmark item."""
    into, row = unused_name(docs, "contamination"), unused_name(docs, "row")
    marked = mark_contamination(docs, read_benchmark(spark, folder), into)
    # A row number keeps the filter above the marks. Pushed into them, it would split the text anew for every word.
    return (marked.withColumn(row, F.monotonically_increasing_id())
            .where((F.col(into).n_hit == 0) & (F.col(row) >= 0)).drop(into, row))
