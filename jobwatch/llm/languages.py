"""Telling a text's language by character models, one per language.

Each model gives a letter's probability after the letters before it, by
interpolated Kneser-Ney smoothing: seen sequences are discounted, and what
that leaves goes to shorter ones, which count by how many different letters
come before them. A text's language is the one whose model needs the fewest
bits a character. How sure that is, and from how many bits on a text is
rejected as none of the languages, is calibrated on texts that the models
have not seen.

Sequences are hashed, and the hashes of all languages sorted into one array
per length with a row of log probabilities each, so one binary search serves
every language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.batches import slices

#: What stands for any run of characters that are no letters.
SPACE = 32
#: Multiplier of the sequences' hashes.
BASE = 0x9E3779B97F4A7C15
#: The answer for a text without letters.
UNDETERMINED = "und"
#: Characters looked up at once, divided by the number of languages, to bound memory.
CELLS = 4_000_000
#: One in so many sampled texts calibrates the models instead of training them.
CALIBRATING = 8


@cache
def _letters() -> np.ndarray:
    """By code point: the letter in lower case, or a space."""
    found = np.full(0x110000, SPACE, "<u4")
    for k in range(0x40000):  # no letters are assigned beyond
        letter = chr(k)
        if letter.isalpha():
            low = letter.lower()
            found[k] = ord(low) if len(low) == 1 else k
    return found


@dataclass
class Pieces:
    """Letters of some texts, each row's after the letters of context before them."""

    rows: list[int]
    sizes: list[int]
    letters: np.ndarray
    #: Places of the letters that aren't context.
    places: np.ndarray


def _joined(rows: list[int], held: list[np.ndarray], before: int) -> Pieces:
    starts = np.cumsum([0, *(len(x) for x in held[:-1])])
    letters = np.concatenate(held)
    counts = np.ones(len(letters), bool)
    counts[(starts[:, None] + np.arange(before)).ravel()] = False
    return Pieces(rows, [len(x) - before for x in held], letters, np.nonzero(counts)[0])


def _pieces(texts: list[str], before: int, most: int) -> Iterator[Pieces]:
    """The texts' letters with single spaces between words, about ``most`` at a time.

    A text begins after spaces. A longer text comes in several pieces, the
    next one after the last letters of the one before.
    """
    letters, rows, held, size = _letters(), [], [], 0
    for row, text in enumerate(texts):
        last = np.full(before, SPACE, "<u4")
        for start in range(0, len(text), most):
            part = unicodedata.normalize("NFC", text[start : start + most]).encode("utf-32-le", "surrogatepass")
            found = letters[np.frombuffer(part, "<u4")]
            found = found[(found != SPACE) | (np.concatenate([last[-1:], found[:-1]]) != SPACE)]
            if not len(found):
                continue
            rows.append(row)
            held.append(np.concatenate([last, found]))
            last, size = held[-1][-before:], size + len(held[-1])
            if size > most:
                yield _joined(rows, held, before)
                rows, held, size = [], [], 0
    if held:
        yield _joined(rows, held, before)


def _hashes(letters: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the sequences of 1 to ``order`` letters that end at each place (``letters``' last axis)."""
    wide = letters.astype(np.uint64)
    found = [wide]
    for k in range(1, order):
        longer = found[-1].copy()
        longer[..., k:] += wide[..., :-k] * np.uint64(pow(BASE, k, 1 << 64))
        found.append(longer)
    return found


def _find(held: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` are in the sorted ``held``, and whether they are there."""
    places = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
    return places, held[places] == wanted


@dataclass
class LanguageModels:
    """Models of all languages: sorted hashes by length, and a row of log probabilities for each."""

    names: list[str]
    sequences: list[np.ndarray]
    chances: list[np.ndarray]
    #: What an unseen letter after a seen context multiplies the shorter sequence's probability by, as a logarithm.
    contexts: list[np.ndarray]
    spare: list[np.ndarray]
    #: Log probability of a letter that no language has.
    unseen: np.ndarray
    sharpness: float = 1.0
    #: Bits a character beyond which a text is none of the language.
    limits: np.ndarray | None = None

    def _log_chances(self, pieces: Pieces) -> np.ndarray:
        """Natural log probability of each letter by language."""
        hashes = _hashes(pieces.letters, len(self.sequences))
        found = np.zeros((len(pieces.places), len(self.names)), np.float32)
        left, at = np.arange(len(found)), pieces.places
        for k in range(len(self.sequences) - 1, -1, -1):
            places, seen = _find(self.sequences[k], hashes[k][at])
            found[left[seen]] += self.chances[k][places[seen]]
            left, at = left[~seen], at[~seen]
            if k and len(left):
                places, seen = _find(self.contexts[k], hashes[k - 1][at - 1])
                found[left[seen]] += self.spare[k][places[seen]]
        found[left] += self.unseen
        return found

    def bits(self, texts: list[str]) -> np.ndarray:
        """Bits a character that each language's model needs for each text; infinite without letters."""
        total, size = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        lettered = np.zeros(len(texts), bool)
        for pieces in _pieces(texts, len(self.sequences) - 1, CELLS // len(self.names)):
            starts = np.cumsum([0, *pieces.sizes[:-1]])
            np.add.at(total, pieces.rows, np.add.reduceat(self._log_chances(pieces), starts, axis=0, dtype=np.float64))
            np.add.at(size, pieces.rows, pieces.sizes)
            lettered[pieces.rows] |= np.logical_or.reduceat(pieces.letters[pieces.places] != SPACE, starts)
        return np.where(lettered[:, None], -total / np.log(2) / np.maximum(size, 1)[:, None], np.inf)

    def judge(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's best language (-1 without letters), how sure it is, and whether the text is rejected."""
        known = np.isfinite(bits[:, 0])
        best = np.where(known, bits.argmin(1), -1)
        least = np.where(known, bits.min(1), 0)
        sure = 1 / np.exp2(-self.sharpness * (np.where(known[:, None], bits, 0) - least[:, None])).sum(1)
        return best, np.where(known, sure, 0), ~known | (least > self.limits[best])


def kneser_ney(letters: np.ndarray, counts: np.ndarray, names: list[str]) -> LanguageModels:
    """Models from the different longest sequences (a row of letters each) and how often each language (column) has them."""
    order, levels = letters.shape[1], []
    for k in range(order, 0, -1):
        hashes = _hashes(letters, k)[-1][:, -1]
        sequences, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if k == order:
            held = np.zeros((len(sequences), len(names)))
            np.add.at(held, place, counts)
        else:  # by how many different letters precede the sequence
            held = np.zeros((len(sequences), len(names)))
            np.add.at(held, place, levels[-1][1] > 0)
        letters = letters[first]
        levels.append((sequences, held, letters))
        letters = letters[:, 1:]
    once, twice = ([(held == n).sum(0) for _, held, _ in levels] for n in (1, 2))
    discounts = [np.clip(a / np.maximum(a + 2 * b, 1), 0.1, 0.9) for a, b in zip(once, twice, strict=True)]
    model = LanguageModels(names, [], [], [], [], np.zeros(len(names)))
    lower = np.full((1, len(names)), 1 / (len(levels[-1][0]) + 1))
    for (sequences, held, letters), discount in zip(reversed(levels), reversed(discounts), strict=True):
        k = letters.shape[1]
        before = _hashes(letters[:, :-1], k - 1)[-1][:, -1] if k > 1 else np.zeros(len(letters), np.uint64)
        contexts, context = np.unique(before, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(names)))
        np.add.at(total, context, held)
        np.add.at(kinds, context, held > 0)
        spare = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        shorter = lower[_find(model.sequences[-1], _hashes(letters[:, 1:], k - 1)[-1][:, -1])[0]] if k > 1 else lower
        lower = np.maximum(held - discount, 0) / np.maximum(total, 1)[context] + spare[context] * shorter
        if k == 1:
            model.unseen = np.log(spare[0] * shorter[0]).astype(np.float32)
        for into, what in ((model.sequences, sequences), (model.chances, np.log(lower).astype(np.float32)), (model.contexts, contexts), (model.spare, np.log(spare).astype(np.float32))):
            into.append(what)
    return model


def calibrate(model: LanguageModels, bits: np.ndarray, real: np.ndarray, rejected: float) -> None:
    """Set how sure a difference in bits makes, and the limits that a share ``rejected`` of each language's texts exceeds.

    A language without any text here gets the largest limit of the others.
    """
    model.sharpness, model.limits = 1.0, np.full(len(model.names), np.inf)
    if not len(real):
        return
    rows = np.arange(len(real))

    def loss(sharpness: float) -> float:
        scaled = -sharpness * (bits - bits.min(1, keepdims=True))
        return float((np.log2(np.exp2(scaled).sum(1)) - scaled[rows, real]).sum()) + sharpness / 10

    model.sharpness = min((2.0**k for k in range(-2, 8)), key=loss)
    own = [bits[real == k, k] for k in range(len(model.names))]
    limits = [np.quantile(x, 1 - rejected) + x.std() if len(x) else -np.inf for x in own]
    model.limits = np.where(np.isfinite(limits), limits, max(limits))


def train_languages(labelled: DataFrame, order: int = 4, characters: int = 2_000_000, rejected: float = 0.001) -> LanguageModels | None:
    """Models of the languages in ``labelled`` (doc_id, text, lang); None without any labelled text.

    They are fitted to whole texts with about ``characters`` characters for
    each language, chosen by hash. Of the sequences found, the most frequent
    stay if there are more than the driver and executors should hold. Rows
    without text or language are left out.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r.size for r in known.groupBy("lang").agg(F.sum(F.length("text")).alias("size")).collect() if r.size}
    if not sizes:
        return None
    names, spark = sorted(sizes), labelled.sparkSession
    shares = F.create_map(*(x for n in names for x in (F.lit(n), F.lit(min(1.0, characters / sizes[n])))))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(chance < shares[F.col("lang")]).withColumn("calibrating", F.pmod(F.xxhash64("text"), F.lit(CALIBRATING)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", CELLS):
            lang = np.array([names.index(x) for x in batch.column("lang").to_pylist()])
            for k in np.unique(lang):
                for pieces in _pieces([t for t, own in zip(texts, lang == k, strict=True) if own], order - 1, CELLS):
                    _, first, n = np.unique(_hashes(pieces.letters, order)[-1][pieces.places], return_index=True, return_counts=True)
                    found = pieces.letters[pieces.places[first][:, None] + np.arange(1 - order, 1)]
                    yield pa.RecordBatch.from_pydict({"lang": pa.array(np.full(len(n), k), pa.int32()), "letters": pa.array([x.tobytes() for x in found], pa.binary()), "n": pa.array(n, pa.int64())})

    most = 4 * CELLS // len(names) ** 2
    counted = sample.where("NOT calibrating").mapInArrow(count, "lang int, letters binary, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "letters", "n").toArrow()
    if not rows.num_rows:
        rows = pa.table({"lang": [0], "letters": [np.full(order, SPACE, "<u4").tobytes()], "n": [1]})
    counts = np.zeros((rows.num_rows, len(names)))
    counts[np.arange(rows.num_rows), rows.column("lang").to_numpy()] = rows.column("n").to_numpy()
    model = kneser_ney(np.frombuffer(b"".join(rows.column("letters").to_pylist()), "<u4").reshape(-1, order), counts, names)

    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", CELLS):
            bits = shared.value.bits(texts)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "bits": pa.array(list(bits), pa.list_(pa.float64()))})

    measured = sample.where("calibrating").mapInArrow(measure, "lang string, bits array<double>").toArrow()
    bits = np.array(measured.column("bits").to_pylist()).reshape(-1, len(names))
    real = np.array([names.index(x) for x in measured.column("lang").to_pylist()], int)
    calibrate(model, bits[np.isfinite(bits[:, 0])], real[np.isfinite(bits[:, 0])], rejected)
    return model


def tell_languages(docs: DataFrame, model: LanguageModels | None) -> DataFrame:
    """``docs`` with language, language_score (0 to 1) and language_rejected; all rows and other columns are kept.

    The whole text counts. A text that is null or has no letter, and every
    text without a model, is ``und`` with score 0 and rejected. Any other text
    gets the likeliest language even if it is rejected as none of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double,rejected:boolean>")
    def told(texts: pa.Array) -> pa.Array:
        model, found = shared.value, [t or "" for t in texts.to_pylist()]
        if model is None:
            best, sure, rejected = np.full(len(found), -1), np.zeros(len(found)), np.ones(len(found), bool)
        else:
            best, sure, rejected = model.judge(model.bits(found))
        names = [UNDETERMINED if k < 0 else model.names[k] for k in best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64()), pa.array(rejected)], ["language", "score", "rejected"])

    result = told("text")
    return docs.withColumns({"language": result["language"], "language_score": result["score"], "language_rejected": result["rejected"]})
