"""Text quality as an ordinal grade, by cumulative-link regression on hashed text.

All grades share one weight for each hashed feature, and ordered thresholds part
them: the probability of at most grade k is the logistic function of threshold k
minus the text's value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.words import WordBlock, mix, word_blocks

#: Graded documents that the model is fitted on, about this many at most.
SAMPLE = 6_000
BITS = 16
STEPS = 150
_GROUPS = 4


def _features(block: WordBlock) -> np.ndarray:
    """Hashed places of each word's features: the word, its end, its first byte, whether it repeats."""
    ends = np.maximum(block.ends - 2, block.starts)
    tail = mix((block.sums[block.ends] - block.sums[ends]) * block.back[ends])
    again = np.zeros(len(block.keys), np.uint64)
    again[1:] = (block.keys[1:] == block.keys[:-1]) + np.uint64(1)
    kinds = [block.keys, tail, mix(block.data[block.starts].astype(np.uint64)), again]
    return np.stack([(mix(k + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int64) for n, k in enumerate(kinds)])


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def values(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean weight of each text's words; 0 for a text without words."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features].sum(0))])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)

    def above(self, values: np.ndarray) -> np.ndarray:
        """Probability of more than grade k, for each text and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -30, 30)))


def fitted(texts: pa.ChunkedArray, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit weights and thresholds to texts with grades from 0 to ``n_grades`` - 1."""
    parts = [(_features(b), np.diff(b.bounds)) for b in word_blocks(texts, fold_case=False)]
    features = np.concatenate([p[0] for p in parts], axis=1) if parts else np.zeros((_GROUPS, 0), np.int64)
    counts = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    shares = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(n_grades - 1)])
    start = -np.log(np.clip(shares, 1e-3, 1 - 1e-3) / (1 - np.clip(shares, 1e-3, 1 - 1e-3)))
    model = GradeModel(np.zeros(1 << BITS), np.sort(start))
    first, second = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for step in range(1, STEPS + 1 if len(grades) else 1):
        above = np.concatenate([np.ones((len(grades), 1)), model.above(model.values(features, bounds)),
                                np.zeros((len(grades), 1))], axis=1)
        rows = np.arange(len(grades))
        high, low = above[rows, grades], above[rows, grades + 1]
        slope = 1 - high - low  # of the log-likelihood, by the text's value
        per_word = np.repeat(slope / np.maximum(counts, 1), counts)
        change = sum(np.bincount(f, per_word, 1 << BITS) for f in features) / len(grades) - 1e-6 * model.weights
        first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change**2
        model.weights += 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        chance = np.maximum(high - low, 1e-9)
        for k in range(n_grades - 1):
            p = above[:, k + 1]
            push = np.where(grades == k, p * (1 - p) / chance, 0) - np.where(grades == k + 1, p * (1 - p) / chance, 0)
            model.thresholds[k] += push.mean()
        model.thresholds = np.maximum.accumulate(model.thresholds)
    return model


def learn_grades(docs: DataFrame, grades: DataFrame, n_grades: int, sample: int = SAMPLE) -> GradeModel:
    """Fit on the documents that ``grades`` (``doc_id``, ``grade``) rates, about ``sample`` of them by a hash of the id."""
    usable = grades.where(F.col("grade").between(0, n_grades - 1)).select("doc_id", F.col("grade").cast("int"))
    share = min(1.0, sample / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade").toArrow()
    return fitted(rows.column("text"), rows.column("grade").to_numpy().astype(np.int64), n_grades)


def graded_documents(docs: DataFrame, model: GradeModel, least: int, sureness: float = 0.5) -> DataFrame:
    """Grade every document.

    Returns ``doc_id``, ``expected_grade``, ``tail`` (probability of grade ``least`` or
    more) and ``kept`` (whether that reaches ``sureness``). A null or blank text gets
    the grades of a text with average words; ids may repeat or be null; other columns
    are not read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("expected_grade", pa.float64()), ("tail", pa.float64()),
                        ("kept", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), fold_case=False):
                above = model.above(model.values(_features(block), block.bounds))
                tail = above[:, least - 1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(tail)), pa.array(above.sum(1)), pa.array(tail),
                     pa.array(tail >= sureness)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, tail double, kept boolean")
