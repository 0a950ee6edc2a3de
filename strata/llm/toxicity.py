"""Toxicity classifier: a subsequence string kernel, Nystroem landmarks and a support vector machine.

The kernel counts the three-letter subsequences that two strings share, each the
fainter the wider its gaps. A word therefore still resembles an insult when it has
a longer ending or characters put in between. Landmarks are the beginnings of words
that stand out in toxic training texts; a text's features are its words' largest
kernel values for each landmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.text_arrays import _LOWER, Slice, find_words, span_hashes, text_slices

#: Labelled documents per class, at most, that landmarks and the classifier are fitted on.
LABELLED_DOCUMENTS = 6000
LANDMARKS = 64
LANDMARK_BYTES = (4, 8)
#: Words are compared in windows of this many bytes, half overlapping.
WINDOW_BYTES = 24
GAP_DECAY = 0.7
SUBSEQUENCE = 3
#: Kernel values are raised to this power (still a kernel), which sets chance likeness further apart from a match.
SHARPNESS = 3


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Kernel values of pairs of strings, given as rows of bytes with 0 behind the end."""
    decay = np.float32(GAP_DECAY)
    equal = [[((left[:, i] == right[:, j]) & (left[:, i] > 0)).astype(np.float32) * decay * decay
              for j in range(right.shape[1])] for i in range(left.shape[1])]
    matches = equal
    for _ in range(SUBSEQUENCE - 1):
        zero = np.zeros(len(left), np.float32)
        above = [zero] * (right.shape[1] + 1)
        longer = []
        for i in range(left.shape[1]):
            longer.append([equal[i][j] * above[j] for j in range(right.shape[1])])
            row = [zero]
            for j in range(right.shape[1]):
                row.append(matches[i][j] + decay * (above[j + 1] + row[j]) - decay * decay * above[j])
            above = row
        matches = longer
    return sum(sum(row) for row in matches)


def _rows(texts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)


def _letters(rows: np.ndarray) -> np.ndarray:
    """The set of byte values of each row, folded into 64 bits."""
    bits = np.where(rows > 0, np.uint64(1) << (rows & 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


class Landmarks:
    """Landmark strings, and the features that texts have by them."""

    def __init__(self, texts: list[bytes]):
        self.rows = _rows(texts, LANDMARK_BYTES[1])
        self.letters = _letters(self.rows)
        self.needed = np.bitwise_count(self.letters).astype(int) - 1
        self.own = subsequence_kernel(self.rows, self.rows)

    def features(self, part: Slice) -> np.ndarray:
        """Largest kernel value of each document's words for each landmark; the landmark itself gives 1."""
        out = np.zeros((len(part.bounds) - 1, len(self.rows)), np.float32)
        words = find_words(part)
        if not len(words.starts) or not len(self.rows):
            return out
        hashes = span_hashes(part.data, words.starts, words.ends)
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        windows, owner = self._windows(part.data, words.starts[first], words.ends[first])
        letters = _letters(windows)
        document = np.repeat(np.arange(len(out)), np.diff(words.bounds))
        for k in range(len(self.rows)):
            near = np.flatnonzero(np.bitwise_count(letters & self.letters[k]) >= self.needed[k])
            if not len(near):
                continue
            value = np.zeros(len(first), np.float32)
            length = int(np.count_nonzero(self.rows[k]))
            kernel = subsequence_kernel(windows[near], np.broadcast_to(self.rows[k, :length], (len(near), length)))
            np.maximum.at(value, owner[near], np.minimum(kernel / self.own[k], 1) ** SHARPNESS)
            at = np.flatnonzero(value[inverse] > 0.01)
            np.maximum.at(out[:, k], document[at], value[inverse[at]])
        return out

    @staticmethod
    def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.maximum(-(-(ends - starts) // (WINDOW_BYTES // 2)) - 1, 1)
        owner = np.repeat(np.arange(len(starts)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begin = starts[owner] + step * (WINDOW_BYTES // 2)
        place = begin[:, None] + np.arange(WINDOW_BYTES)
        return np.where(place < ends[owner][:, None], _LOWER[data[np.minimum(place, len(data) - 1)]], 0).astype(np.uint8), owner


def chosen_landmarks(texts: DataFrame) -> list[bytes]:
    """Word beginnings that are common in toxic and rare in other documents of ``texts(text, toxic)``."""
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"))).alias("word")).where("length(word) >= 4")
    counted = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    beginnings = (counted.select(F.explode(F.transform(F.sequence(F.lit(LANDMARK_BYTES[0]), F.lit(LANDMARK_BYTES[1])),
                                                       lambda n: F.when(F.length("word") >= n, F.substring("word", F.lit(1), n)))).alias("start"), "toxic", "clean")
                  .where("start is not null").groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    best = (beginnings.where("toxic >= 5 and toxic >= 30 * clean").orderBy(F.desc("toxic"), F.desc(F.length("start")), "start").limit(20 * LANDMARKS).collect())
    chosen: list[str] = []
    for row in best:
        if not any(row.start.startswith(c) or c.startswith(row.start) for c in chosen):
            chosen.append(row.start)
    return [c.encode()[:LANDMARK_BYTES[1]] for c in chosen[:LANDMARKS]]


def _trained(features: np.ndarray, labels: np.ndarray, kernel: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights on the features and a constant, so that their sum is the log-odds of label 1."""
    values, vectors = np.linalg.eigh(kernel + 1e-3 * np.eye(len(kernel)))
    spread = vectors / np.sqrt(np.maximum(values, 1e-3))
    inputs = np.hstack([features @ spread, np.ones((len(features), 1))])
    sign = np.where(labels > 0, 1.0, -1.0)
    balance = np.where(labels > 0, 0.5 / max((labels > 0).sum(), 1), 0.5 / max((labels <= 0).sum(), 1)) * len(labels)
    ridge = np.eye(inputs.shape[1]) * 1e-2
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton steps on the squared hinge loss
        active = sign * (inputs @ weights) < 1
        x, b = inputs[active], balance[active]
        step = np.linalg.solve((x * b[:, None]).T @ x + ridge, (x * b[:, None]).T @ sign[active])
        if np.allclose(step, weights, atol=1e-9):
            break
        weights = step
    margin, slope, shift = inputs @ weights, 1.0, 0.0
    for _ in range(50):  # log-odds from margins
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        x = np.stack([margin, np.ones_like(margin)])
        move = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-2 * np.eye(2), x @ (labels - p) - 1e-2 * np.array([slope, shift]))
        slope, shift = np.clip(slope + move[0], 0.1, 50), np.clip(shift + move[1], -50, 50)
        if np.abs(move).max() < 1e-6:
            break
    return spread @ weights[:-1] * slope, float(weights[-1] * slope + shift)


def toxicity_scores(documents: DataFrame, labels: DataFrame, held_out: str, labelled_documents: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents(doc_id, text)``.

    Fitted on ``labels(doc_id, toxic)`` outside the rows that meet ``held_out``, a SQL
    condition on doc_id, and on at most ``labelled_documents`` of each class. Only
    the text is scored; a null text reads as empty. Without documents of both classes
    every score is the share of toxic labels.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                             F.col("text").cast("string").alias("text"))
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
             .join(texts.where("not held_out").select("doc_id").distinct(), "doc_id"))
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_documents) for c in (0, 1)]
    sample = stored(texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "toxic", "text").where("text is not null"), "labelled")
    landmarks = Landmarks(chosen_landmarks(sample))

    fitted = _featured(sample, landmarks, ["toxic"], None, 0.0).toArrow()
    truth = fitted.column("toxic").to_numpy().astype(float)
    features = np.array(fitted.column("features").to_pylist(), float).reshape(len(truth), len(landmarks.rows))
    if len(landmarks.rows) and 0 < truth.mean() < 1:
        pairs = [np.repeat(landmarks.rows, len(landmarks.rows), axis=0), np.tile(landmarks.rows, (len(landmarks.rows), 1))]
        kernel = (subsequence_kernel(*pairs).reshape(len(landmarks.rows), -1) / np.sqrt(np.outer(landmarks.own, landmarks.own))) ** SHARPNESS
        weights, constant = _trained(features, truth, kernel)
    else:
        share = np.clip(truth.mean() if len(truth) else 0.5, 0.01, 0.99)
        weights, constant = np.zeros(len(landmarks.rows)), float(np.log(share / (1 - share)))
    score = 1 / (1 + F.exp(-F.col("odds")))
    return _featured(texts, landmarks, ["doc_id", "held_out"], weights, constant).select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def _featured(texts: DataFrame, landmarks: Landmarks, names: list[str], weights: np.ndarray | None, constant: float) -> DataFrame:
    """Each text's features, or their weighted sum where weights are given, next to the named columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                features = landmarks.features(part)
                last = pa.array(list(features), pa.list_(pa.float32())) if weights is None else pa.array(features @ weights + constant)
                yield pa.RecordBatch.from_arrays([*(batch.column(n).slice(part.first, part.last - part.first) for n in names), last],
                                                 [*names, "features" if weights is None else "odds"])

    kinds = dict(texts.dtypes)
    return texts.select(*names, "text").mapInArrow(
        run, ", ".join(f"{n} {kinds[n]}" for n in names) + (", features array<float>" if weights is None else ", odds double"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table, holding out every fifth document by the checksum of its id."""
    return toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"),
                           "crc32(cast(doc_id as string)) % 5 = 0")
