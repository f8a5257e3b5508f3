"""A toxicity classifier that doesn't mind which group a text mentions.

A logistic model over the words of a text and their beginnings, learned from
labelled texts. Where a labelled text names a group of people, a copy names
another group instead; the loss adds the squared difference between the two
scores, so that the name itself earns no score and neutral mentions aren't
taken for abuse.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.batches import slices

#: Features are hashed to so many places.
PLACES = 1 << 18
#: Characters of a word's beginning that are a feature of their own.
BEGINNING = 4
WORD = re.compile(r"\w+")

#: Terms for groups of people, each swapped with the next of its list. English, German, French and Spanish.
GROUPS = [
    ["women", "men"],
    ["woman", "man"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"],
    ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "citizens", "refugees"],
    ["disabled", "elderly", "young"],
    ["frauen", "männer"],
    ["muslime", "christen", "juden"],
    ["femmes", "hommes"],
    ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"],
    ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {term: group[(k + 1) % len(group)] for group in GROUPS for k, term in enumerate(group)}


@dataclass
class Toxicity:
    """Weights of hashed features and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.bias, -30, 30))))


def _features(words: set[str]) -> np.ndarray:
    found = {zlib.crc32(w.encode()) % PLACES for w in words}
    found |= {zlib.crc32(b"^" + w[:BEGINNING].encode()) % PLACES for w in words if len(w) > BEGINNING}
    return np.fromiter(found, np.int32, len(found))


def features(text: str) -> np.ndarray:
    """Places of the different words of ``text``, in lower case, and of their beginnings."""
    return _features(set(WORD.findall(text.lower())))


def swapped_features(text: str) -> np.ndarray | None:
    """Features of ``text`` with every group term swapped; None if it has none."""
    words = set(WORD.findall(text.lower()))
    return _features({SWAPS.get(w, w) for w in words}) if words & SWAPS.keys() else None


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All features of all rows, and where each row starts; an empty row gets the spare last place."""
    rows = [r if len(r) else np.array([PLACES], np.int32) for r in rows]
    return np.concatenate(rows), np.cumsum([0, *map(len, rows)])[:-1]


def fit(rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], fairness: float = 10, certain: int = 10, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Toxicity:
    """Weights for labelled ``rows`` of features; ``pairs`` hold a text's features before and after a swap.

    A feature is scaled by the log ratio of its frequencies under the two
    labels, less if it is in under ``certain`` texts.
    With one label only, or no rows, every text gets that label's share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Toxicity(np.zeros(PLACES + 1), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    (flat, starts), row = _flat(rows), np.repeat(np.arange(len(rows)), [max(1, len(r)) for r in rows])
    seen = [np.bincount(flat[labels[row] == y], minlength=PLACES + 1) for y in (0, 1)]
    ratio = np.log((seen[1] + 1) / ((labels == 1).sum() + 2)) - np.log((seen[0] + 1) / ((labels == 0).sum() + 2))
    scale = ratio * np.minimum(1, (seen[0] + seen[1]) / certain)
    scale[PLACES] = 0
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    values = scale[flat]
    if pairs:
        (before, at), (after, then) = _flat([p[0] for p in pairs]), _flat([p[1] for p in pairs])
    weights, bias, first, second = np.zeros(PLACES + 1), model.bias, np.zeros(PLACES + 2), np.zeros(PLACES + 2)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[flat] * values, starts) + bias, -30, 30)))
        error = (score - labels) * balance
        slope = np.bincount(flat, error[row] * values, PLACES + 1) + decay * weights
        if pairs:
            scaled = weights * scale
            gap = fairness * (np.add.reduceat(scaled[before], at) - np.add.reduceat(scaled[after], then)) / len(pairs)
            for places, sign in ((before, 1), (after, -1)):
                own = np.repeat(gap, np.diff([*(at if sign == 1 else then), len(places)]))
                slope += sign * np.bincount(places, own, PLACES + 1) * scale
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Toxicity(weights * scale, float(bias))


def train_toxicity(labelled: DataFrame, most: int = 10_000, fairness: float = 10) -> Toxicity:
    """Fit the classifier to ``labelled`` (doc_id, text, toxic).

    At most ``most`` rows are used, those whose ids have the smallest
    hashes. Rows without a label are left out; a null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4_000_000):
            changed = [swapped_features(t) for t in texts]
            found = {"toxic": batch.column("toxic").cast(pa.int32()), "features": pa.array([features(t).tobytes() for t in texts], pa.binary())}
            yield pa.RecordBatch.from_pydict(found | {"swapped": pa.array([None if x is None else x.tobytes() for x in changed], pa.binary())})

    known = labelled.where("toxic IS NOT NULL").select("doc_id", "text", "toxic")
    sample = known.join(F.broadcast(known.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most)), "doc_id", "left_semi")
    rows = sample.select("text", "toxic").mapInArrow(run, "toxic int, features binary, swapped binary").toArrow().to_pydict()
    read = [np.frombuffer(x, np.int32) for x in rows["features"]]
    pairs = [(x, np.frombuffer(y, np.int32)) for x, y in zip(read, rows["swapped"], strict=True) if y is not None]
    return fit(read, np.array(rows["toxic"], int), pairs, fairness)


def score_toxicity(docs: DataFrame, model: Toxicity, into: str = "toxicity_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in the column ``into``; all rows and other columns are kept.

    The whole text counts. A null or empty text gets the model's bias alone.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a fixed number of weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(features(t or "")) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn(into, score("text"))
