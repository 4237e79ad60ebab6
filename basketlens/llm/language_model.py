"""Score texts with a Brown class bigram model learned from the corpus.

Every training word gets a class. The most frequent ones are sorted by exchange
clustering: each moves to the class that raises the likelihood of the class bigrams
most, until a sweep moves none. Each other word then joins the class in which its
own neighbours make it likeliest, counted over all its places in the training texts.
A text's probability is the product of class transitions and of word emissions. Words
never seen share the mass of words seen once with the same ending, in their class.

Counts cover every training document. Only tables of fixed size reach the driver: the
most frequent words with their counts and neighbours, and the classes' own tables.
Counts, neighbours and classes of other words stay in Spark and meet the documents in
a join. The neighbours of one such word lie in one row, two bytes for each place; as
FREQUENT_WORDS words are more frequent, that is a small part of the corpus.

Words are the runs between ASCII white space, A-Z in lower case; each text ends with
one more token. Null text counts as empty. A document without an id trains.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from basketlens.llm.chunks import text_chunks, texts_of
from basketlens.llm.documents import read_documents
from basketlens.session import materialize

FOLDS, HELD_OUT = 7, 2
END = "\n"  # no word holds white space
#: Words whose counts and classes every task knows; the rest are joined.
FREQUENT_WORDS = 50_000
#: Words that are exchanged between classes; the others join the classes these form.
CLUSTERED_WORDS = 1_500
ENDING = 2
CLASSES = 32
SWEEPS = 8
#: Distinct words that a task adds up before it passes them on.
HELD_WORDS = 300_000
#: Scores are whole numbers of this part, so that sums don't depend on their order.
UNIT = 1 << 20


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def tokens_of(text: str) -> list[str]:
    return [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").lower().split()] + [END]


def _training_texts(batch: pa.RecordBatch) -> list[list[str]]:
    return [tokens_of(t) for i, t in zip(batch.column("doc_id").to_pylist(), texts_of(batch)) if not is_held_out(i)]


def count_words(docs: DataFrame) -> DataFrame:
    """Every training token with its count ``c``."""
    schema = pa.schema([("word", pa.string()), ("c", pa.int64())])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in text_chunks(batches):
            for tokens in _training_texts(batch):
                held.update(tokens)
            if len(held) > HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], schema=schema)
                held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                         schema=schema)

    return docs.mapInArrow(counted, "word string, c bigint").groupBy("word").agg(F.sum("c").alias("c"))


def numbers_of(texts: list[list[str]], number: dict[str, int]) -> np.ndarray:
    """The words of all texts in a row by number, after an end token; words without a number get the next free one."""
    other = len(number)
    return np.array([number[END], *[number.get(w, other) for t in texts for w in t]])


def count_bigrams(docs: DataFrame, words: list[str]) -> np.ndarray:
    """How often each word follows each other one, all further words as one; every text is preceded by its end token."""
    size = len(words) + 1

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(words)}
        total = np.zeros(size * size, np.int64)
        for batch in text_chunks(batches):
            row = numbers_of(_training_texts(batch), number)
            np.add.at(total, row[:-1] * size + row[1:], 1)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    rows = docs.mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class per item, by exchange from an even start until no move raises the likelihood."""
    size = len(bigrams)
    owner = np.arange(size) % classes
    member = np.eye(classes)[owner]
    table = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for item in range(size):
            after = np.bincount(owner, bigrams[item], classes)
            before = np.bincount(owner, bigrams[:, item], classes)
            own = bigrams[item, item]
            if not after.any() and not before.any():
                continue
            old = owner[item]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            # Likelihood gained in each class: its row and column with the item less those without.
            rows, columns = table + after, table + before[:, None]
            gain = (_xlogx(rows) - _xlogx(table)).sum(1) + (_xlogx(columns) - _xlogx(table)).sum(0)
            both = np.diag(table)
            gain += _xlogx(both + after + before + own) - _xlogx(both + after) - _xlogx(both + before) + _xlogx(both)
            for axis, more in ((1, after.sum() + own), (0, before.sum() + own)):
                total = table.sum(axis)
                gain -= _xlogx(total + more + (before if axis else after)) - _xlogx(total + (before if axis else after))
            new = int(np.argmax(gain))
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
            owner[item] = new
        if not moved:
            break
    return owner


def neighbour_scores(bigrams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How much each class gains by a word between two classes: a row per class, a column per pair of neighbours."""
    member = np.eye(CLASSES)[owner]
    own = member[:-1]  # further words count as neighbours only; where they belong is yet to be found
    before, after = member.T @ bigrams[:, :-1] @ own + 0.5, member.T @ bigrams[:-1].T @ own + 0.5
    before, after = np.log(before / before.sum(0)), np.log(after / after.sum(0))
    return np.rint(UNIT * (before[:, None] + after[None]).reshape(-1, CLASSES).T).astype(np.int64)


def count_neighbours(docs: DataFrame, words: list[str], near: np.ndarray, clustered: int) -> np.ndarray:
    """For each word from number ``clustered`` on, how often each class stands before it, then after it.

    ``near`` is the class of each word as a neighbour, and at its end that of all further words.
    """
    width, size = 2 * CLASSES, len(words) - clustered
    names = [f"n{k}" for k in range(width)]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(words)}
        total = np.zeros(size * width, np.int64)
        for batch in text_chunks(batches):
            row = numbers_of(_training_texts(batch), number)
            at = np.flatnonzero((row >= clustered) & (row < len(words)))  # never an end token, so each has both neighbours
            np.add.at(total, (row[at] - clustered) * width + near[row[at - 1]], 1)
            np.add.at(total, (row[at] - clustered) * width + CLASSES + near[row[at + 1]], 1)
        table = total.reshape(size, width)
        seen = np.flatnonzero(table.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(c) for c in table[seen].T]], names=["word", *names])

    rows = (docs.mapInArrow(counted, ", ".join(f"{c} bigint" for c in ["word", *names]))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in names]).toArrow())
    table = np.zeros((size, width), np.int64)
    table[rows["word"].to_numpy()] = np.stack([rows[c].to_numpy() for c in names], 1)
    return table


def class_frequent_words(docs: DataFrame, words: list[str], clustered: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word, and at the end that of further words as neighbours; and the ``neighbour_scores``."""
    bigrams = count_bigrams(docs, words[:clustered])
    owner = exchange_classes(bigrams)
    scores = neighbour_scores(bigrams, owner)
    if len(words) <= clustered:
        return owner, scores
    near = np.r_[owner[:-1], np.full(len(words) - clustered + 1, owner[-1])]
    pairs = scores.reshape(CLASSES, CLASSES, CLASSES)
    # A pair's score is a sum of one part per neighbour; that of class 0 after the word is taken off the first part.
    parts = np.concatenate([pairs[:, :, 0], pairs[:, 0] - pairs[:, :1, 0]], 1)
    best = (count_neighbours(docs, words, near, clustered) @ parts.T).argmax(1)
    return np.r_[owner[:-1], best, owner[-1]], scores


def class_rare_words(uses: DataFrame, scores: np.ndarray) -> DataFrame:
    """Count ``c`` and ``class`` of each word in ``uses``, which has a row per place with the pair of classes around it."""
    @F.arrow_udf("int")
    def best(near: pa.Array) -> pa.Array:
        starts, pairs = near.offsets.to_numpy()[:-1] - near.offsets[0].as_py(), near.flatten().to_numpy()
        return pa.array(np.stack([np.add.reduceat(s[pairs], starts) for s in scores]).argmax(0), pa.int32())

    return (uses.groupBy("word").agg(F.collect_list("near").alias("near"))
            .select("word", F.size("near").cast("bigint").alias("c"), best("near").alias("class")))


def find_words(docs: DataFrame, counts: dict[str, int], owner: np.ndarray) -> DataFrame:
    """Each document's tokens by class, sums over its frequent words, and its other words with place and neighbours."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    kinds = {"doc_id": "bigint", "n_tokens": "bigint", "n_known": "bigint", "base": "double", "own": "double",
             "path": "binary", "words": "array<string>", "places": "array<int>", "near": "array<smallint>"}

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(shared.value)}
        c = np.array([*shared.value.values(), 0])
        known, more, own = (c > 0).astype(np.int64), np.log10(c + 1), np.log10(np.maximum(c, 1))
        for batch in text_chunks(batches):
            texts = [tokens_of(t) for t in texts_of(batch)]
            row = numbers_of(texts, number)
            classes = owner[row]
            row, path = row[1:], classes[1:].astype(np.uint8).tobytes()
            ends = np.cumsum([len(t) for t in texts])
            starts = np.r_[0, ends[:-1]]
            rare = np.flatnonzero(row == len(number))
            text = np.searchsorted(ends, rare, "right")
            places = rare - starts[text]
            lists = pa.array(np.searchsorted(rare, np.r_[0, ends]), pa.int32())
            around = classes[rare] * CLASSES + classes[rare + 2]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(ends - starts), *[pa.array(np.add.reduceat(x[row], starts)) for x in (known, more, own)],
                pa.array([path[a:b] for a, b in zip(starts, ends)], pa.binary()),
                *[pa.ListArray.from_arrays(lists, x) for x in (
                    pa.array([texts[t][p] for t, p in zip(text.tolist(), places.tolist())], pa.string()),
                    pa.array(places, pa.int32()), pa.array(around, pa.int16()))]], names=list(kinds))

    return docs.mapInArrow(found, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def count_transitions(paths: DataFrame) -> np.ndarray:
    """How often each class follows each other one in ``path``; the last token of a text also precedes its first."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for path in batch.column("path"):
                row = np.frombuffer(path.as_buffer(), np.uint8).astype(np.int64)
                total += np.bincount(np.r_[row[-1], row[:-1]] * CLASSES + row, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    rows = paths.select("path").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES * CLASSES)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(CLASSES, CLASSES)


@F.arrow_udf(BinaryType())
def completed(path: pa.Array, found: pa.Array) -> pa.Array:
    """The path with the classes of joined words, given as place * 256 + class."""
    out = []
    for old, new in zip(path, found):
        row = np.frombuffer(old.as_buffer(), np.uint8)
        if new.is_valid:
            row, (place, own) = row.copy(), np.divmod(new.values.to_numpy(), 256)
            row[place] = own
        out.append(row.tobytes())
    return pa.array(out, pa.binary())


def _by_class(values: np.ndarray, index: Column) -> Column:
    return F.get(F.array(*[F.lit(float(v)) for v in values]), index)


def score_documents(docs: DataFrame, frequent: int = FREQUENT_WORDS, clustered: int = CLUSTERED_WORDS) -> DataFrame:
    """One row per document: token counts, the add-one unigram score and the class model's score, in log10."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = count_words(docs).persist(StorageLevel.DISK_ONLY)  # read three times, then given up
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = {r["word"]: r["c"] for r in counts.orderBy(F.desc("c"), "word").limit(frequent).collect()}
    top = {END: top.pop(END, total and counts.where(F.col("word") == END).first()["c"]), **top}
    counts.unpersist()
    owner, scores = class_frequent_words(docs, list(top), clustered)

    # The row number ties a document's rare words to it, also where ids are missing or repeated.
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    texts = materialize(find_words(docs, top, owner).select("*", F.monotonically_increasing_id().alias("row"), held_out.alias("held_out")))
    uses = texts.select("row", "held_out", F.inline(F.arrays_zip("words", "places", "near")).alias("word", "place", "near"))
    rare = materialize(class_rare_words(uses.where("NOT held_out").select("word", "near"), scores))

    # Tokens of each class, and its words seen once, which stand for those never seen.
    c = np.array(list(top.values()))
    tokens, once = (np.bincount(owner[:-1], x, CLASSES) for x in (c, c == 1))
    for r in rare.groupBy("class").agg(F.sum("c").alias("n"), F.count_if(F.col("c") == 1).alias("once")).collect():
        tokens[r["class"]] += r["n"]
        once[r["class"]] += r["once"]
    unseen = (once + 0.5) / (tokens + 1)
    single = spark.createDataFrame([(w, int(k)) for w, n, k in zip(top, c, owner) if n == 1], "word string, class int")
    ending = F.substring("word", -ENDING, ENDING).alias("ending")
    endings = (single.union(rare.where("c = 1").select("word", "class")).groupBy(ending, "class").agg(F.count("*").alias("n"))
               .groupBy("ending").agg(F.max(F.struct("n", "class")).alias("likely")))
    novel = F.coalesce("likely.class", F.lit(int(once.argmax())))
    new_word = F.log10(F.coalesce("likely.n", F.lit(0.5))) + _by_class(np.log10(unseen / (once + 0.5)), novel)

    # Classes of words never seen are marked by CLASSES, as their emission is in ``own`` already.
    found = (uses.join(rare, "word", "left").select("row", "place", "c", "class", ending)
             .join(F.broadcast(endings), "ending", "left")  # a row for two letters
             .groupBy("row").agg(
                 F.count("c").alias("more_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("more_base"),
                 F.sum(F.coalesce(F.log10("c"), new_word)).alias("more_own"),
                 F.collect_list(F.col("place").cast("bigint") * 256 + F.coalesce("class", novel + CLASSES)).alias("found")))
    zero = F.lit(0)
    texts = materialize(texts.drop("words", "places", "near").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base"), (F.col("own") + F.coalesce("more_own", zero)).alias("own"),
        completed("path", "found").alias("path")))

    table = count_transitions(texts.where("NOT held_out")) + 0.5
    transition = np.log10(table / table.sum(1, keepdims=True))
    emission = np.r_[np.log10((1 - unseen) / np.maximum(tokens, 1)), np.zeros(CLASSES)]

    @F.arrow_udf("double")
    def followed(path: pa.Array) -> pa.Array:
        """Transitions of a text's classes and what each class adds to the counts of its words."""
        rows = (np.frombuffer(p.as_buffer(), np.uint8) for p in path)
        return pa.array([float(transition[np.r_[r[-1], r[:-1]] % CLASSES, r % CLASSES].sum() + emission[r].sum()) for r in rows], pa.float64())

    norm = float(np.log10(total + distinct + 1))
    return texts.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                        (F.col("base") - norm * F.col("n_tokens")).alias("base_score"), (F.col("own") + followed("path")).alias("score"))


def language_scores_table(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a model of those that are not held out."""
    return score_documents(read_documents(spark, folder))
