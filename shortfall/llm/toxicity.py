"""Toxic passages as maximum-scoring segments of token log-odds.

Words and word beginnings that mark toxic text are learned from labelled
documents, with log-odds under a Dirichlet prior (Monroe et al., "Fightin'
Words", 2008). A linear scan (Ruzzo and Tompa, 1999) finds every passage in which
they outweigh plain words, and the extreme-value law of such scores in clean text
(Karlin and Altschul, 1990) tells how surprising a passage is for its document's
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.words import WordBlock, word_blocks

#: Labelled documents that the model is learned from, about this many at most.
SAMPLE = 12_000
#: Lengths in bytes of the word beginnings that are counted beside whole words.
PREFIXES = (4, 5, 6, 7, 8)
#: Standard errors by which a term's log-odds must exceed zero. Millions of terms
#: are compared, and about one in a million passes this by chance.
SURE = 4.75
#: Toxic documents that must hold a term; fewer can't pass the test above.
_LEAST = 6
#: Weight of the prior, in documents: a term is first taken to be as frequent in
#: toxic documents as in all.
_PRIOR = 2.0


def _terms(block: WordBlock) -> list[np.ndarray]:
    return [block.keys, *(block.prefix_keys(k) for k in PREFIXES)]


@dataclass
class ToxicTerms:
    """Terms with their scores, the score of all other words, and the calibration."""

    keys: np.ndarray
    scores: np.ndarray
    plain: float
    rate: float
    slope: float
    offset: float

    def word_scores(self, block: WordBlock) -> np.ndarray:
        """The highest score of a word's terms, 0 where none is known."""
        found = np.zeros(len(block.keys))
        if len(self.keys):
            held = np.zeros(1 << 16, bool)
            held[(self.keys & np.uint64(0xFFFF)).astype(np.int64)] = True
            for keys in _terms(block):
                at = np.flatnonzero(held[(keys & np.uint64(0xFFFF)).astype(np.int64)])
                place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
                found[at] = np.maximum(found[at], np.where(self.keys[place] == keys[at], self.scores[place], 0))
        return found

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of the expected number of equally high passages in clean text of this length."""
        return np.where(best > 0, np.clip(best - np.log(self.rate * np.maximum(words, 1)), -20, 60), -20.0)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.offset, -30, 30)))


def segments(places: list[int], scores: list[float], plain: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words, as first and last word and score.

    ``places`` are the words with a positive score; every other word scores
    ``plain``, which is negative. Each run names the last one before it that started
    from a lower sum, so that the search for a run to join skips all between: the time
    grows with the number of places alone.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum up to the end, last lower run
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total += plain * (place - last - 1)
        first, before, total, last = place, total, total + score, place
        k = len(runs) - 1
        while True:
            while k >= 0 and runs[k][2] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= total:
                runs.append((first, place, before, total, k))
                break
            joined, (first, _, before, _, k) = k, runs[k]
            del runs[joined:]
    return [(a, b, high - low) for a, b, low, high, _ in runs]


def _document_segments(block: WordBlock, terms: ToxicTerms) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    scores = terms.word_scores(block)
    at = np.flatnonzero(scores)
    owner = np.searchsorted(block.bounds, at, side="right") - 1
    cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)).tolist() if len(at) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        doc = int(owner[a])
        yield doc, segments((at[a:b] - block.bounds[doc]).tolist(), scores[at[a:b]].tolist(), terms.plain)


def _fitted_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a little shrinkage.

    Without toxic examples every text counts as clean.
    """
    if not y.any():
        return 0.0, -10.0
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-2 * weights
        weights = weights + np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), slope)
    return float(max(weights[0], 0)), float(weights[1])


def _held_counts(texts: pa.ChunkedArray, rows: np.ndarray, keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of the given rows (only ``keys``, if given) and in how many of them each occurs."""
    found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for block in word_blocks(texts.take(pa.array(rows)), letters_only=True):
        terms = np.stack(_terms(block))
        own = []
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            held = np.unique(terms[:, a:b])
            own.append(held if keys is None else held[np.isin(held, keys, assume_unique=True)])
        found, place = np.unique(np.concatenate([found, *own]), return_inverse=True)
        weights = np.concatenate([counts, np.ones(len(place) - len(counts), np.int64)])
        counts = np.bincount(place, weights, len(found)).astype(np.int64)
    return found, counts


def learned_terms(texts: pa.ChunkedArray, toxic: np.ndarray) -> ToxicTerms:
    """Learn terms and calibration from labelled texts (0 or 1 each)."""
    is_toxic, is_clean = np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)
    keys, in_toxic = _held_counts(texts, is_toxic, None)
    keys, in_toxic = keys[in_toxic >= _LEAST], in_toxic[in_toxic >= _LEAST]
    known, counts = _held_counts(texts, is_clean, keys)
    in_clean = np.zeros(len(keys))
    in_clean[np.searchsorted(keys, known)] = counts
    usual = (in_toxic + in_clean) / max(len(toxic), 1)
    one, none = in_toxic + _PRIOR * usual, in_clean + _PRIOR * usual
    odds = (np.log(one / (len(is_toxic) + _PRIOR - one + 0.5)) - np.log(none / (len(is_clean) + _PRIOR - none + 0.5)))
    sure = odds / np.sqrt(1 / one + 1 / none) > SURE if len(keys) else np.zeros(0, bool)
    # Without any clean document the error of log-odds is mostly that of the prior;
    # the chance that all of a term's documents are toxic says it directly.
    share = max(len(is_toxic), 1) / max(len(toxic), 1)
    sure |= (in_clean == 0) & (in_toxic * np.log(share) < -SURE**2 / 2 - np.log(SURE * np.sqrt(2 * np.pi)))
    terms = ToxicTerms(keys[sure], odds[sure], -0.02, 1.0, 1.0, 0.0)
    best, words, row = np.zeros(len(toxic)), np.zeros(len(toxic)), 0
    for block in word_blocks(texts, letters_only=True):
        words[row : row + block.last - block.first] = np.diff(block.bounds)
        for doc, found in _document_segments(block, terms):
            best[row + doc] = max(x for _, _, x in found)
        row += block.last - block.first
    high = np.where(best[is_clean] > 0, np.exp(np.minimum(best[is_clean], 10)), 0)
    terms.rate = float((high.sum() + 1) / (words[is_clean].sum() + 1))
    terms.slope, terms.offset = _fitted_curve(terms.surprise(best, words), (toxic == 1).astype(float))
    return terms


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document is kept for testing: one of ``folds`` by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicTerms:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    Held-out documents are left out, and of the others about ``sample`` are taken,
    chosen by a hash of their ids.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    share = min(1.0, sample / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return learned_terms(rows.column("text"), rows.column("toxic").to_numpy())


def toxicity_scores(docs: DataFrame, terms: ToxicTerms) -> DataFrame:
    """Score every document for toxicity.

    Returns ``doc_id``, ``score`` (probability of the toxic label), ``predicted``
    (1 from a score of 0.5) and ``passages``, the toxic passages that clean text of
    that length would rarely hold, as first word, number of words and score. Words
    are runs of letters and digits. A null or blank text has the score of a text
    without toxic words; ids may repeat or be null; other columns are not read.
    """
    passage = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()),
                        ("passages", pa.list_(passage))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), letters_only=True):
                n = block.last - block.first
                best, words, passages = np.zeros(n), np.diff(block.bounds), [[] for _ in range(n)]
                for doc, found in _document_segments(block, terms):
                    best[doc] = max(x for _, _, x in found)
                    rare = terms.surprise(np.array([x for _, _, x in found]), words[doc]) > 0
                    passages[doc] = [{"first_word": a, "n_words": b - a + 1, "score": x}
                                     for (a, b, x), keep in zip(found, rare) if keep]
                score = terms.probability(terms.surprise(best, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(score),
                     pa.array((score >= 0.5).astype(np.int32)), pa.array(passages, pa.list_(passage))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int, "
             "passages array<struct<first_word: long, n_words: long, score: double>>")


def without_toxic(docs: DataFrame, terms: ToxicTerms) -> DataFrame:
    """The rows whose text is not predicted to be toxic, all columns unchanged."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(place), letters_only=True):
                best = np.zeros(block.last - block.first)
                for doc, found in _document_segments(block, terms):
                    best[doc] = max(x for _, _, x in found)
                clean = terms.probability(terms.surprise(best, np.diff(block.bounds))) < 0.5
                yield batch.slice(block.first, len(clean)).filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
