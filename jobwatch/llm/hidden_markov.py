"""Scoring texts with a hidden Markov language model over word classes.

Every word belongs to a class: frequent words have one each, the others are
grouped by their last letters. Latent states emit classes and follow each
other; a word's probability is its class's times its add-one share of that
class. Baum-Welch counts, summed over the partitions, train the states, and
the scaled forward recursion gives a text's exact probability.

Word counts are joined to the corpus by blocks of a few MB of text: each
block sends its different words once, however often they occur, and gets
their counts back. So neither a task nor the driver ever holds the whole
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.batches import by_size, materialize, slices

#: Characters of text in a block.
BLOCK = 16_000_000
#: The end of a text, counted as a token; no word holds a line feed.
END = b"\n"
#: Tokens of a text that are counted at once when states are trained.
WINDOW = 1024
#: Tokens before and after these that are read with them, without being counted, so that the states there are as in the whole text.
AROUND = 48
#: Tokens times texts that are scored or counted at once, to bound memory.
CELLS = 400_000


@dataclass
class States:
    """Log-free parameters: ``start`` (K), ``move`` (K x K) and ``emit`` (classes x K)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _groups(texts: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Places and a matrix (time x texts, -1 after the end) of texts of similar length."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    held: list[int] = []
    for k in [*order, None]:
        if held and (k is None or len(texts[held[0]]) * (len(held) + 1) > CELLS or 2 * len(texts[k]) < len(texts[held[0]]) - 32):
            matrix = np.full((len(texts[held[0]]), len(held)), -1, np.int32)
            for column, j in enumerate(held):
                matrix[: len(texts[j]), column] = texts[j]
            yield held, matrix
            held = []
        held.append(k)


def _forward(states: States, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled state probabilities after each token, and each token's probability given those before."""
    emitted = np.where(matrix[..., None] >= 0, states.emit[matrix], 1.0)
    scale = np.empty(matrix.shape)
    now = np.broadcast_to(states.start, emitted.shape[1:])
    for t in range(len(matrix)):
        now = (now if t == 0 else now @ states.move) * emitted[t]
        scale[t] = now.sum(1)
        now = now / scale[t][:, None]
        emitted[t] = now
    return emitted, np.where(matrix >= 0, scale, 1.0)


def log_likelihoods(states: States, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each sequence of classes. Only the current state of each is held."""
    found = np.zeros(len(texts))
    for held, matrix in _groups(texts):
        now, total = np.broadcast_to(states.start, (len(held), len(states.start))), np.zeros(len(held))
        for t, classes in enumerate(matrix):
            if classes[-1] < 0:  # texts come longest first
                alive = int((classes >= 0).sum())
                now, classes = now[:alive], classes[:alive]
            now = (now if t == 0 else now @ states.move) * states.emit[classes]
            scale = now.sum(1)
            total[: len(now)] += np.log10(scale)
            now = now / scale[:, None]
        found[held] = total
    return found


def expected_counts(states: States, texts: list[np.ndarray]) -> tuple[States, float]:
    """How often each start, move and emission is expected to have made ``texts``, and their log probability.

    Long texts are read in windows that overlap. Each token and each move is
    counted in one of them, and a start only at the beginning of a text.
    """
    total, likely = States(np.zeros_like(states.start), np.zeros_like(states.move), np.zeros_like(states.emit)), 0.0
    windows = [(t, a) for t in texts for a in range(0, len(t), WINDOW)]
    parts = [t[max(0, a - AROUND) : a + WINDOW + AROUND] for t, a in windows]
    begins = np.array([min(a, AROUND) for _, a in windows])
    for held, matrix in _groups(parts):
        place, begin = np.arange(len(matrix))[:, None], begins[held]
        counted = (matrix >= 0) & (place >= begin) & (place < begin + WINDOW)
        alpha, scale = _forward(states, matrix)
        likely += float(np.log(scale[counted]).sum())
        beta = np.ones_like(alpha[0])
        for t in range(len(matrix) - 1, -1, -1):
            alive = (matrix[t] >= 0)[:, None]
            alpha[t] *= beta * alive
            if t:
                seen = np.where(alive, states.emit[matrix[t]] * beta / scale[t][:, None], 0)
                total.move += states.move * (alpha[t - 1].T @ (seen * counted[t][:, None]))
                beta = np.where(alive, seen @ states.move.T, 1)
        total.start += alpha[0][begin == 0].sum(0)
        cell = matrix[counted][:, None] * len(states.start) + np.arange(len(states.start))
        total.emit += np.bincount(cell.ravel(), alpha[counted].ravel(), states.emit.size).reshape(states.emit.shape)
    return total, likely


def estimate(counts: States, add: float = 0.01) -> States:
    """Parameters from counts, smoothed so that nothing is impossible."""
    emit = counts.emit + add * (1 + counts.emit.sum(1, keepdims=True) / counts.emit.sum() * len(counts.emit))
    return States((counts.start + 1) / (counts.start + 1).sum(), (counts.move + 1) / (counts.move + 1).sum(1, keepdims=True), emit / emit.sum(0))


def _classes(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def _read(docs: DataFrame) -> DataFrame:
    """The texts as numbers of words in their block's list of different words, and those lists."""
    schema = "block long, doc_id long, held_out boolean, tokens binary, words array<binary>, learned array<long>"
    arrow = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("tokens", pa.binary()), ("words", pa.list_(pa.binary())), ("learned", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        places: dict[bytes, int] = {END: 0}
        learned, size = np.zeros(1, np.int64), 0

        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block, "words": list(places), "learned": learned}], arrow)

        for batch, texts in slices(batches, "text", BLOCK // 8):
            rows, counted = [], []
            for doc_id, held_out, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), texts, strict=True):
                words = text.encode().lower().split()  # of bytes: only A-Z and ASCII white space
                tokens = np.array([*(places.setdefault(w, len(places)) for w in words), 0], "<u4")
                rows.append({"block": block, "doc_id": doc_id, "held_out": bool(held_out), "tokens": tokens.tobytes()})
                counted += [] if held_out else [tokens]
                size += len(text)
            learned = np.concatenate([learned, np.zeros(len(places) - len(learned), np.int64)])
            if counted:
                learned += np.bincount(np.concatenate(counted), minlength=len(places))
            yield pa.RecordBatch.from_pylist(rows, arrow)
            if size > BLOCK:
                yield listed()
                block, places, learned, size = block + 1, {END: 0}, np.zeros(1, np.int64), 0
        yield listed()

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, schema)


def _vocabulary(lists: DataFrame, frequent: int, endings: int) -> tuple[DataFrame, np.ndarray]:
    """Each block's words by place, with count and class; and how many tokens and types each class has."""
    spark = lists.sparkSession
    words = lists.select("block", F.explode(F.arrays_zip("words", "learned")).alias("w")).where("w.learned > 0").groupBy("w.words").agg(F.sum("w.learned").alias("n"))
    counts = materialize(words.withColumnRenamed("words", "word"), "word-counts")
    top = [(bytes(r.word), k) for k, r in enumerate(counts.orderBy(F.desc("n"), "word").limit(frequent).collect())]
    own = F.broadcast(spark.createDataFrame(top, "word binary, own int"))
    ending = F.lit(frequent) + F.pmod(F.xxhash64(F.expr("substring(word, -2, 2)")), F.lit(endings)).cast("int")
    classed = counts.join(own, "word", "left").withColumn("class", F.coalesce("own", ending))
    sizes = np.zeros((2, frequent + endings))
    for row in classed.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        sizes[:, row[0]] = row[1:]
    listed = lists.select("block", F.posexplode("words").alias("place", "word")).join(counts, "word", "left").join(own, "word", "left")
    return listed.select("block", "place", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("own", ending).alias("class")), sizes


def _resolve(found: DataFrame, words: DataFrame, sizes: np.ndarray, frequent: int) -> DataFrame:
    """Each text's classes, number of known tokens, base score and share of its classes."""
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, share double, classes binary"

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words.column("place").to_numpy())
        n, class_ = (words.column(c).to_numpy()[order] for c in ("n", "class"))
        base = np.log10((n + 1) / (sizes.sum() + 1))
        share = np.where(class_ < frequent, 0, np.log10((n + 1) / (sizes[:, class_].sum(0) + 1)))
        class_ = class_.astype("<u2")
        read = [np.frombuffer(x, "<u4") for x in texts.column("tokens").to_pylist()]
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "held_out": texts.column("held_out"),
                "n_tokens": pa.array([len(t) for t in read], pa.int64()),
                "n_known": pa.array([int((n[t] > 0).sum()) for t in read], pa.int64()),
                "base_score": pa.array([float(base[t].sum()) for t in read], pa.float64()),
                "share": pa.array([float(share[t].sum()) for t in read], pa.float64()),
                "classes": pa.array([class_[t].tobytes() for t in read], pa.binary()),
            }
        )

    # As many partitions as blocks, so that a task's input doesn't grow with the corpus.
    blocks = max(found.where("words IS NOT NULL").count(), found.sparkSession.sparkContext.defaultParallelism)
    texts = found.where("tokens IS NOT NULL").select("block", "doc_id", "held_out", "tokens").repartition(blocks, "block")
    words = words.withColumnRenamed("block", "listed_in").repartition(blocks, "listed_in")
    return texts.groupBy("block").cogroup(words.groupBy("listed_in")).applyInArrow(run, schema)


def _counts(texts: DataFrame, states: States) -> tuple[States, float]:
    """Baum-Welch counts of all ``texts`` and their log probability, summed over partitions."""
    k, classes = len(states.start), len(states.emit)
    names = [f"state{j}" for j in range(k)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row per class, one per state's moves, the starts and the log probability.
        total = np.zeros((classes + k + 2, k))
        for batch in batches:
            read = _classes(batch.column("classes"))
            for held in by_size(read, [len(x) for x in read], 4 * CELLS):
                found, likely = expected_counts(states, held)
                total[:-1] += np.concatenate([found.emit, found.move, found.start[None]])
                total[-1, 0] += likely
        used = np.nonzero(total.any(1))[0]
        yield pa.RecordBatch.from_pydict({"row": pa.array(used, pa.int32())} | {n: total[used, j] for j, n in enumerate(names)})

    summed = texts.select("classes").mapInArrow(run, "row int, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
    total = np.zeros((classes + k + 2, k))
    for row in summed.collect():
        total[row.row] = row[1:]
    return States(total[-2], total[classes:-2], total[:classes]), total[-1, 0]


def train_states(texts: DataFrame, classes: int, states: int, rounds: int, gain: float, seed_texts: int) -> States:
    """Latent states fitted to the ``classes`` of all ``texts`` by Baum-Welch.

    Every round counts every text. They end when the log probability of the
    texts rises by less than the share ``gain``, or after ``rounds``. They
    start from a fit to ``seed_texts`` texts, which saves a few of them.
    """
    random = np.random.default_rng(0)
    ids = [r.doc_id for r in texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(seed_texts).collect()]
    sample = [np.frombuffer(r.classes, "<u2") for r in texts.where(F.col("doc_id").isin(ids)).select("classes").limit(seed_texts).collect()]
    found = estimate(States(np.ones(states), np.ones((states, states)) + 20 * np.eye(states), random.random((classes, states))))
    for _ in range(10 if sample else 0):
        found = estimate(expected_counts(found, sample)[0])
    before = -np.inf
    for _ in range(rounds if sample else 0):
        counts, likely = _counts(texts, found)
        found = estimate(counts)
        if likely - before < gain * abs(likely):
            break
        before = likely
    return found


def score_texts(docs: DataFrame, states: int = 8, frequent: int = 2000, endings: int = 1000, rounds: int = 12, gain: float = 0.0003, seed_texts: int = 500) -> DataFrame:
    """Log10 probabilities of all ``docs`` (doc_id, text, held_out), learned from those not held out.

    Tokens are runs of anything but ASCII white space, A-Z in lower case,
    and one end. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (single words with add-one counts)
    and score (the Markov model).

    A null, empty or blank text is its end alone. A null held_out counts as
    false. Repeated rows and null ids are kept and counted as often as they
    occur. An empty table gives no rows; if everything is held out, all
    words are unknown. Other columns are left out.
    """
    found = materialize(_read(docs), "blocks")
    words, sizes = _vocabulary(found.where("words IS NOT NULL"), frequent, endings)
    texts = materialize(_resolve(found, words, sizes, frequent), "word-classes")
    model = train_states(texts.where("NOT held_out"), frequent + endings, states, rounds, gain, seed_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = _classes(batch.column("classes"))
            likely = [x for held in by_size(read, [len(x) for x in read], 4 * CELLS) for x in log_likelihoods(model, held)]
            score = np.array(likely) + batch.column("share").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(score, pa.float64())], [*batch.schema.names[:5], "score"])

    scored = texts.select("doc_id", "held_out", "n_tokens", "n_known", "base_score", "share", "classes")
    scored = scored.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(sizes[0].sum())).cast("long").alias("train_tokens"), "base_score", "score")
