"""Text scores from a class-based bigram model (Brown clustering by exchange).

Words are assigned to classes.  A word's probability is that of its
class after the previous word's class, times that of the word within its class.
Exchange clustering improves the classes in rounds: every word moves to the
class under which its neighbours' classes are most likely.  The most frequent
words are clustered first; all others seen ``LEAST`` times or more then join these
classes by the same rule, from a table of their neighbours' classes.  Seldom
words form a class of their own, and so does the end of a text.

Word counts cover all training documents.  The most frequent words' counts and
classes go to every worker; the others are joined, so no worker holds the whole
vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import saved, slices

#: Words clustered first, classes, rounds of exchange, and words whose counts every worker holds.
CLUSTERED, CLASSES, ROUNDS, SHARED = 4096, 64, 8, 200_000
#: How often a word beyond those clustered first must occur to have a class.
LEAST = 5
#: The classes of seldom words and of ends, the number of all, and the mark of a word still to be looked up.
RARE, END, ALL, OPEN = CLASSES, CLASSES + 1, CLASSES + 2, 255
#: Distinct words or word pairs that a task gathers before it passes them on.
GATHERED = 500_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; A-Z are lower-cased."""
    return (text or "").encode().lower().split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in slices(batches, 0):
        counts.update(chain.from_iterable(map(words_of, batch.column(0).to_pylist())))
        if len(counts) >= GATHERED:
            yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
    if counts:
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})


def codes_of(texts: list[str | None], codes: dict[bytes, int]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Word codes of several texts in a row, each after an end code and with one at its end."""
    words = [words_of(t) for t in texts]
    rare, end = len(codes), len(codes) + 1
    found = [end]
    for own in words:
        found += [codes.get(w, rare) for w in own]
        found.append(end)
    return np.array(found), words


def cluster(pairs: np.ndarray, size: int) -> np.ndarray:
    """Classes of ``size`` words, most frequent first, from (first, second, count) rows.

    The last two codes, rare words and the end, keep classes of their own.
    """
    classes = np.append(np.arange(size) % CLASSES, [CLASSES, CLASSES + 1])
    first, second, n = pairs[:, 0], pairs[:, 1], pairs[:, 2].astype(float)
    for _ in range(ROUNDS):
        after, before = np.zeros((size + 2, CLASSES + 2)), np.zeros((size + 2, CLASSES + 2))
        np.add.at(after, (first, classes[second]), n)
        np.add.at(before, (second, classes[first]), n)
        moves, into = np.zeros((CLASSES + 2, CLASSES + 2)), np.zeros((CLASSES + 2, CLASSES + 2))
        np.add.at(moves, classes, after)
        np.add.at(into, classes, before)
        likely = lambda table: np.log((table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True))[:CLASSES]
        moved = np.argmax(after[:size] @ likely(moves).T + before[:size] @ likely(into).T, axis=1)
        if (moved == classes[:size]).all():
            break
        classes[:size] = moved
    return classes


def likely(table: np.ndarray) -> np.ndarray:
    """The log probability of every neighbour's class under each class that words can have."""
    return np.log((table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True))[:CLASSES]


def best_classes(contexts: pa.ChunkedArray | pa.Array, after: np.ndarray, into: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's best class, and how often each class comes after and before it.

    ``contexts`` lists per word (context, n), where a context is the class before times ``ALL`` plus that after.
    """
    word = np.repeat(np.arange(len(contexts)), pc.list_value_length(contexts).to_numpy(zero_copy_only=False))
    context, n = (pc.list_flatten(contexts).field(i).to_numpy() for i in (0, 1))
    count = lambda neighbour: np.bincount(word * ALL + neighbour, n, len(contexts) * ALL).reshape(-1, ALL)
    follows, precedes = count(context % ALL), count(context // ALL)
    return np.argmax(follows @ likely(after).T + precedes @ likely(into).T, axis=1), follows, precedes


def join_classes(words: DataFrame, after: np.ndarray, into: np.ndarray) -> DataFrame:
    """``words`` (word, n, contexts) with classes: word, n, class.

    ``after`` and ``into`` count the classes after and before the members of each
    class.  Every round, all words move to their best class and are counted there.
    """
    found, before = np.zeros((2, ALL, ALL)), None
    for _ in range(ROUNDS):
        tables = (after + found[0], into + found[1])

        def count_moves(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, ALL, ALL))
            for batch in batches:
                best, *neighbours = best_classes(batch.column(0), *tables)
                for own, more in zip(counts, neighbours):
                    np.add.at(own, best, more)
            yield pa.record_batch({"counts": pa.array([counts.astype("i8").tobytes()], pa.binary())})

        rows = words.select("contexts").mapInArrow(count_moves, "counts binary")
        cells = rows.select(F.col("counts")).toLocalIterator()
        found = sum((np.frombuffer(r.counts, "i8").reshape(2, ALL, ALL) for r in cells), np.zeros((2, ALL, ALL)))
        if before is not None and (found == before).all():
            break
        before = found

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = best_classes(batch.column(2), *tables)[0]
            yield pa.record_batch({"word": batch.column(0), "n": batch.column(1), "class": pa.array(best, pa.int32())})

    return saved(words.select("word", "n", "contexts").mapInArrow(assign, "word binary, n long, class int"), "word-classes")


def language_model_scores(docs: DataFrame, trains: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_tokens (words and one end), n_known, train_tokens, base_score, score.

    ``trains`` is a condition that selects the training documents.  ``base_score``
    sums log10((c + 1) / (N + V + 1)) over the tokens, where c is a token's count
    in training, N all tokens and V distinct ones; ``score`` is the log10
    probability under the class model.  A null or empty text is its end alone.
    Repeated rows are scored each.  Without training documents every count is 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.expr(trains).alias("trains"))
    spark, training = docs.sparkSession, texts.filter("trains").select("text")
    counts = saved(training.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total, vocabulary = words + ends, distinct + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED).toArrow()
    frequent, often = top["word"].to_pylist(), top["n"].to_numpy()
    size = min(CLUSTERED, len(frequent))
    codes = spark.sparkContext.broadcast({w: i for i, w in enumerate(frequent[:size])})

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 16_000_000):
            found, _ = codes_of(batch.column(0).to_pylist(), codes.value)
            pairs, n = np.unique(found[:-1] * (size + 2) + found[1:], return_counts=True)
            yield pa.record_batch({"pair": pa.array(pairs, pa.int64()), "n": pa.array(n, pa.int64())})

    pairs = training.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair = pairs["pair"].to_numpy()
    links = np.stack([pair // (size + 2), pair % (size + 2), pairs["n"].to_numpy()], axis=1).astype(np.int64).reshape(-1, 3)
    classes = cluster(links, size)
    after, into = np.zeros((ALL, ALL)), np.zeros((ALL, ALL))
    np.add.at(after, (classes[links[:, 0]], classes[links[:, 1]]), links[:, 2])
    np.add.at(into, (classes[links[:, 1]], classes[links[:, 0]]), links[:, 2])
    shared = spark.sparkContext.broadcast({w: i for i, w in enumerate(frequent)})
    #: Whether words that not every worker knows may occur often enough for a class.
    more_often = len(frequent) == SHARED and often[-1] >= LEAST
    enough = int((often >= LEAST).sum())

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often every word not clustered yet stands between two classes."""
        known, unknown = shared.value, 0 if more_often else enough
        for batch in slices(batches, 0, 16_000_000):
            found, words = codes_of(batch.column(0).to_pylist(), codes.value)
            numbers: dict[bytes, int] = {}
            number = np.array([numbers.setdefault(w, len(numbers)) if known.get(w, unknown) < enough else -1
                               for w in chain.from_iterable(words) if w not in codes.value], np.int64)
            at = np.flatnonzero(found == size)[number >= 0]
            context = classes[found[at - 1]] * ALL + classes[found[at + 1]]
            cells, n = np.unique(number[number >= 0] * ALL**2 + context, return_counts=True)
            yield pa.record_batch({"word": pa.array(list(numbers), pa.binary()).take(pa.array(cells // ALL**2)),
                                   "context": pa.array(cells % ALL**2, pa.int32()), "n": pa.array(n, pa.int64())})

    neighbours = (training.mapInArrow(count_contexts, "word binary, context int, n long")
                  .groupBy("word", "context").agg(F.sum("n").alias("n"))
                  .groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("context", "n")).alias("contexts")))
    classed = join_classes(saved(neighbours.filter(F.col("total") >= LEAST).withColumnRenamed("total", "n"), "neighbours"), after, into)

    members = np.bincount(classes[:size], often[:size], ALL)
    clustered = size
    for r in classed.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        members[r["class"]] += r.n
        clustered += r.words
    rare_total = words - int(members.sum()) + distinct - clustered + 1
    share = np.log10(np.maximum(members, 1))
    share[RARE], share[END] = np.log10(rare_total), 0.0
    class_of = np.append(classes[:size], np.full(len(frequent) - size, RARE)).astype("u1")
    place = shared.value
    next_words = classed.orderBy(F.desc("n"), "word").limit(SHARED).toArrow()
    for word, own in zip(next_words["word"].to_pylist(), next_words["class"].to_pylist()):
        if word in place:
            class_of[place[word]] = own
    # the last entry stands for words still to be looked up
    class_of, count_of = np.append(class_of, OPEN).astype("u1"), np.append(often, 0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: the classes of its words and the logarithms of their counts, but for words in ``others``."""
        key, known = TaskContext.get().partitionId() << 36, shared.value
        for batch in slices(batches, 1):
            rows = []
            for text in batch.column(1).to_pylist():
                own = words_of(text)
                at = np.array([known.get(w, -1) for w in own], np.int64)
                n, of = count_of[at], class_of[at]
                logs = np.log10(n + 1.0)
                rows.append((key, len(own) + 1, int((n > 0).sum()) + (ends > 0), float(logs.sum() + np.log10(ends + 1)),
                             float(np.where(of < RARE, np.log10(np.maximum(n, 1)), logs).sum()), of.tobytes(),
                             [own[i] for i in np.flatnonzero(at < 0)]))
                key += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, kinds)]
            yield pa.record_batch([columns[0], batch.column(0), batch.column(2), *columns[1:]],
                                  names=["key", "id", "trains", "n_tokens", "seen", "base", "model", "classes", "others"])

    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, trains boolean, n_tokens long, seen long, base double, model double, classes binary"
    found = saved(texts.mapInArrow(look_up, f"key long, {fields}, others array<binary>"), "known-words")
    entries = counts.join(classed.select("word", "class"), "word", "left")
    class_column, n = F.coalesce("class", F.lit(RARE)), F.col("n")
    replies = (found.select("key", F.posexplode("others").alias("at", "word")).join(entries, "word")
               .groupBy("key").agg(F.count("*").alias("more_seen"), F.sum(F.log10(n + 1)).alias("more"),
                                   F.sum(F.log10(F.when(class_column < RARE, n).otherwise(n + 1))).alias("more_model"),
                                   F.collect_list(F.when(class_column < RARE, F.struct("at", "class"))).alias("replies")))

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes of all words between two ends; words that stay unknown are rare."""
        for batch in batches:
            full = []
            for own, reply in zip(batch["classes"].to_pylist(), batch["replies"].to_pylist()):
                own = np.frombuffer(own, "u1").copy()
                still = np.flatnonzero(own == OPEN)
                own[still] = RARE
                for r in reply or ():
                    own[still[r["at"]]] = r["class"]
                full.append(bytes([END]) + own.tobytes() + bytes([END]))
            columns = {name: batch[name] for name in ("id", "trains", "n_tokens", "seen", "base", "model")}
            yield pa.record_batch(columns | {"classes": pa.array(full, pa.binary())})

    none = F.lit(0.0)
    done = saved(found.join(replies, "key", "left").select(
        "id", "trains", "n_tokens", (F.col("seen") + F.coalesce("more_seen", F.lit(0))).alias("seen"),
        (F.col("base") + F.coalesce("more", none)).alias("base"), (F.col("model") + F.coalesce("more_model", none)).alias("model"),
        "classes", "replies").mapInArrow(complete, fields), "classes")

    def count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros(ALL**2, np.int64)
        for batch in batches:
            for own in batch.column(0).to_pylist():
                own = np.frombuffer(own, "u1").astype(np.int64)
                steps += np.bincount(own[:-1] * ALL + own[1:], minlength=ALL**2)
        yield pa.record_batch({"steps": pa.array([steps.tobytes()], pa.binary())})

    moves = np.full(ALL**2, 0.5)
    for r in done.filter("trains").select("classes").mapInArrow(count_steps, "steps binary").toLocalIterator():
        moves += np.frombuffer(r.steps, "i8")
    moves = moves.reshape(ALL, ALL)
    moves = (np.log10(moves / moves.sum(axis=1, keepdims=True)) - share).ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for own in batch["classes"].to_pylist():
                own = np.frombuffer(own, "u1").astype(np.int64)
                steps.append(float(moves[own[:-1] * ALL + own[1:]].sum()))
            columns = {name: batch[name] for name in ("id", "n_tokens", "seen", "base", "model")}
            yield pa.record_batch(columns | {"steps": pa.array(steps, pa.float64())})

    return done.mapInArrow(score, f"id {kind}, n_tokens long, seen long, base double, model double, steps double").select(
        F.col("id").alias(id_column), "n_tokens", F.col("seen").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (F.col("model") + F.col("steps")).alias("score"))
