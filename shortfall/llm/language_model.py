"""Text probabilities from a small causal self-attention model joined with word counts.

The model predicts subword ids in two steps, first a group of ids and then one of the
group. It starts from some documents and then learns from every token of all training
documents: tasks train copies of it on their own documents, and the copies are averaged
(McMahan et al., 2017). Long texts are scored in overlapping windows, each token once,
with text before it. Words are counted in all training documents, and a word's chance is
a weighted mean of the model's and that of its count, under several weights at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.bpe import Transducer, Vocabulary
from shortfall.llm.staging import staged
from shortfall.llm.words import WordBlock, word_blocks

#: Documents that the attention model starts from, about this many at most.
SAMPLE = 3_000
#: Parts of all training documents; after each one the copies of the model are averaged.
ROUNDS = 2
#: Learning rates of the start and of the first round after it.
START_RATE = 0.02
ROUND_RATE = 0.002
#: First merges of the tokenizer that make up the subwords.
MERGES = 4_000
#: Ids in a group.
GROUP = 64
WINDOW = 64
#: Places from one window to the next; the others are read again as text before.
STEP = 56
WIDTH = 16
STEPS = 1_000
_BATCH = 48
#: Windows in a step of further training, where steps are many.
_FURTHER_BATCH = 192
_SCORED_AT_ONCE = 512
#: Frequent words whose counts every task holds; others are joined.
FREQUENT = 1 << 18
#: Words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 2_000_000
#: Words whose subwords a task remembers at most.
REMEMBERED = 1 << 20
#: The model's weights beside the word counts; a text's chance is the mean of its chances under them.
SHARES = np.linspace(0.05, 0.95, 10)
_END = np.uint64(0)


def _weights(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of scores, in the place of the scores, and their sums over the last axis."""
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    return x, x @ np.ones(x.shape[-1], x.dtype)


class AttentionModel:
    """One causal self-attention layer over subword ids; id 0 starts and ends a text.

    Words begin with an id below ``n_starts``, a whole number of groups.
    """

    def __init__(self, n_ids: int, n_starts: int = 0, seed: int = 1):
        rng = np.random.default_rng(seed)
        groups = -(-n_ids // GROUP)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3 / np.sqrt(WIDTH)).astype("f4")
        self.start_groups = n_starts // GROUP
        self.weights = {"ids": draw(groups * GROUP, WIDTH) * np.float32(np.sqrt(WIDTH)), "places": draw(WINDOW, WIDTH),
                        **{k: draw(WIDTH, WIDTH) for k in ("query", "key", "value", "mixed")},
                        "groups": draw(WIDTH, groups), "group_bias": np.zeros(groups, "f4"),
                        "members": draw(groups, WIDTH, GROUP), "member_bias": np.zeros((groups, GROUP), "f4")}
        self.later = np.triu(np.full((WINDOW, WINDOW), -1e9, "f4"), 1)

    def _states(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["ids"][ids] + w["places"]
        query, key, value = x @ (w["query"] / np.float32(np.sqrt(WIDTH))), x @ w["key"], x @ w["value"]
        seen = query @ key.transpose(0, 2, 1)
        seen += self.later
        seen, total = _weights(seen)
        heard = seen @ value / total[..., None]
        return x, query, key, value, seen, total, heard, x + heard @ w["mixed"]

    def _by_group(self, state: np.ndarray, wanted: np.ndarray, places: np.ndarray) -> tuple:
        """Order by wanted groups and the run of each, then the places' states and wanted members in that order."""
        group = (wanted // GROUP).astype(np.int16)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(len(self.weights["group_bias"]) + 1)).tolist()
        runs = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        return order, runs, state[places[order]], wanted[order] % GROUP

    def chances(self, before: np.ndarray, wanted: np.ndarray, scored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probabilities at the scored places of each window: of the wanted id, and that a word begins."""
        w, wanted = self.weights, wanted[scored]
        state = self._states(before)[-1].reshape(-1, WIDTH)
        order, runs, state, member = self._by_group(state, wanted, np.flatnonzero(scored))
        groups, total = _weights(state @ w["groups"] + w["group_bias"])
        starts = groups[:, : self.start_groups] @ np.ones(self.start_groups, "f4") / total
        found = np.empty(len(order), "f4")
        for k, a, b in runs:
            members, sums = _weights(state[a:b] @ w["members"][k] + w["member_bias"][k])
            found[a:b] = groups[a:b, k] * members[np.arange(b - a), member[a:b]] / sums
        both = np.empty((2, len(order)), "f4")
        both[:, order] = found / total, starts
        return tuple(np.log(np.maximum(both, 1e-30)))

    def log_chances(self, before: np.ndarray, wanted: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log-probabilities of the wanted ids at the scored places of each window."""
        return self.chances(before, wanted, scored)[0]

    def slopes(self, before: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-probability of the wanted ids."""
        w, (x, query, key, value, seen, total, heard, state) = self.weights, self._states(before)
        seen /= total[..., None]
        own, wanted = state[real], wanted[real]
        groups, total = _weights(own @ w["groups"] + w["group_bias"])
        groups /= total[:, None]
        groups[np.arange(len(own)), wanted // GROUP] -= 1
        groups /= len(own)
        d_own, d_members, d_bias = groups @ w["groups"].T, np.zeros_like(w["members"]), np.zeros_like(w["member_bias"])
        order, runs, ordered, member = self._by_group(own, wanted, np.arange(len(own)))
        for k, a, b in runs:
            members, total = _weights(ordered[a:b] @ w["members"][k] + w["member_bias"][k])
            members /= total[:, None]
            members[np.arange(b - a), member[a:b]] -= 1
            members /= len(own)
            d_members[k], d_bias[k] = ordered[a:b].T @ members, members.sum(0)
            d_own[order[a:b]] += members @ w["members"][k].T
        d_state = np.zeros_like(state)
        d_state[real] = d_own
        flat = lambda a: a.reshape(-1, a.shape[-1])
        d_heard = d_state @ w["mixed"].T
        d_value, d_seen = seen.transpose(0, 2, 1) @ d_heard, d_heard @ value.transpose(0, 2, 1)
        d_seen = seen * (d_seen - (d_seen * seen).sum(2, keepdims=True))
        scale = np.float32(np.sqrt(WIDTH))
        d_query, d_key = d_seen @ key / scale, d_seen.transpose(0, 2, 1) @ query
        d_x = d_state + d_query @ w["query"].T + d_key @ w["key"].T + d_value @ w["value"].T
        d_ids, order = np.zeros_like(w["ids"]), np.argsort(before, axis=None, kind="stable")
        ids, first = np.unique(before.reshape(-1)[order], return_index=True)
        d_ids[ids] = np.add.reduceat(flat(d_x)[order], first)
        return {"ids": d_ids, "places": d_x.sum(0), "query": flat(x).T @ flat(d_query), "key": flat(x).T @ flat(d_key),
                "value": flat(x).T @ flat(d_value), "mixed": flat(heard).T @ flat(d_state),
                "groups": own.T @ groups, "group_bias": groups.sum(0), "members": d_members, "member_bias": d_bias}


def windows(ids: list[np.ndarray], step: int = STEP) -> tuple[np.ndarray, ...]:
    """Windows, one each ``step`` places, over texts given as subword ids, each text followed by id 0.

    Returns the ids before each place, the ids wanted there, which places are scored
    (every token in just one window, in order) and the text of each window.
    """
    return _windows(np.concatenate([y for x in ids for y in (x, [0])]).astype(np.int64), np.array([len(x) + 1 for x in ids]), step)


def _windows(flat: np.ndarray, counts: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    begin = np.cumsum(counts) - counts
    runs = 1 + np.maximum(0, -(-(counts - WINDOW) // step))
    owner = np.repeat(np.arange(len(counts)), runs)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    place = number[:, None] * step + np.arange(WINDOW)
    real = place < counts[owner][:, None]
    at = np.where(real, place, 0) + begin[owner][:, None]
    before = np.where(real & (place > 0), flat[at - 1], 0)
    return before, np.where(real, flat[at], 0), real & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - step)), owner


class _Adam:
    """Steps of one training run, with running means of the slopes and their squares."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def step(self, before: np.ndarray, wanted: np.ndarray, scored: np.ndarray, rate: float) -> None:
        self.steps += 1
        first, second = self.first, self.second
        for k, slope in self.model.slopes(before, wanted, scored).items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            self.model.weights[k] = self.model.weights[k] - (
                rate * (first[k] / (1 - 0.9**self.steps)) / (np.sqrt(second[k] / (1 - 0.99**self.steps)) + 1e-8)).astype("f4")


def trained(ids: list[np.ndarray], n_ids: int, n_starts: int = 0, seed: int = 1) -> AttentionModel:
    """Train on texts given as subword ids, by Adam steps on random windows."""
    model, rng = AttentionModel(n_ids, n_starts, seed), np.random.default_rng(seed)
    if not ids:
        return model
    before, wanted, scored, _ = windows(ids)
    seen = np.bincount(wanted[scored], minlength=model.weights["member_bias"].size).reshape(-1, GROUP) + 0.01
    model.weights["group_bias"] = np.log(seen.sum(1) / seen.sum()).astype("f4")
    model.weights["member_bias"] = np.log(seen / seen.sum(1, keepdims=True)).astype("f4")
    adam = _Adam(model)
    for step in range(1, STEPS + 1):
        some = rng.integers(0, len(before), _BATCH)
        adam.step(before[some], wanted[some], scored[some], START_RATE * (1 - step / (STEPS + 1)))
    return model


class Subwords:
    """Ids for the subwords of lower-cased words, each with one space before it.

    Subwords with the space come first, then, from a new group on, the others.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.transducer = Transducer(vocabulary)
        used = sorted({*self.transducer.first_ids.tolist(), *self.transducer.made.tolist()})
        starts = [k for k in used if self.transducer.bytes[k][:1] == b" "]
        others = [k for k in used if self.transducer.bytes[k][:1] != b" "]
        self.n_starts = -(-(len(starts) + 1) // GROUP) * GROUP
        self.size = self.n_starts + len(others)
        self.small = np.zeros(max(used) + 1, np.int64)
        self.small[starts] = np.arange(1, len(starts) + 1)
        self.small[others] = np.arange(self.n_starts, self.size)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.counts, self.flat = np.array([_END]), np.zeros(1, int), np.ones(1, int), np.zeros(1, int)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Remember the subwords of new words; very long ones are encoded in stretches."""
        stretches = [(k, x[a : a + 1024]) for k, x in enumerate(words) for a in range(0, len(x), 1024)]
        found = self.transducer.merged([x for _, x in stretches])
        counts = np.bincount([k for k, _ in stretches], [len(x) for x in found], len(words)).astype(int)
        place = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, place, len(self.flat) + np.cumsum(counts) - counts)
        self.counts, self.keys = np.insert(self.counts, place, counts), np.insert(self.keys, place, keys)
        self.flat = np.concatenate([self.flat, self.small[[k for x in found for k in x]]])

    def of_words(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of a block's words with id 0 after each text, and how many each word or end has."""
        if max(len(self.keys), len(self.flat) // 8) > REMEMBERED:
            self._forget()
        keys = np.insert(block.keys, block.bounds[1:], _END)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        if (self.keys[place] != keys).any():
            fresh = np.flatnonzero(np.delete(self.keys[place] != keys, block.bounds[1:] + np.arange(len(block.bounds) - 1)))
            new, at = np.unique(block.keys[fresh], return_index=True)
            data = block.data.tobytes().lower()
            self._learn(new, [b" " + data[a:b] for a, b in zip(block.starts[fresh[at]].tolist(), block.ends[fresh[at]].tolist())])
            place = np.searchsorted(self.keys, keys)
        counts = self.counts[place]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.flat[np.repeat(self.first[place], counts) + within], counts

    def of_texts(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Subword ids of each text."""
        found = []
        for block in word_blocks(texts):
            flat, counts = self.of_words(block)
            ends = np.cumsum(counts)[block.bounds[1:] + np.arange(len(block.bounds) - 1)]
            found += [x[:-1] for x in np.split(flat, ends[:-1])]
        return found


def word_chances(model: AttentionModel, subwords: Subwords, block: WordBlock) -> np.ndarray:
    """The model's natural log-probability of each word, and of the end after each text.

    A word is complete when another word or the end begins; that it does is part of the
    word's chance, so that the chances of all words add up to one.
    """
    flat, counts = subwords.of_words(block)
    ends = block.bounds[1:] + np.arange(len(block.bounds) - 1)
    before, wanted, scored, _ = _windows(flat, np.diff(np.cumsum(counts)[ends], prepend=0), STEP)
    parts = [model.chances(before[a : a + _SCORED_AT_ONCE], wanted[a : a + _SCORED_AT_ONCE], scored[a : a + _SCORED_AT_ONCE])
             for a in range(0, len(before), _SCORED_AT_ONCE)]
    found, start = (np.concatenate([p[k] for p in parts]).astype("f8") for k in range(2))
    begin = np.cumsum(counts) - counts
    after = np.append(start[begin[1:]], 0)
    after[ends] = 0
    return np.add.reduceat(found, begin) - start[begin] + after


def text_chances(model: np.ndarray, counted: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Log-probabilities (base 10) of ``n`` texts whose words have these chances under the model and by their counts."""
    each = np.stack([np.bincount(owner, np.log10(share * model + (1 - share) * counted + 1e-300), n) for share in SHARES])
    top = each.max(0)
    return top + np.log10(np.mean(10 ** (each - top), 0))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0.0, 0
    for batch in batches:
        for weights, own in zip(batch.column(0), batch.column(1)):
            total, n = total + np.frombuffer(weights.as_py()), n + own.as_py()
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([n])], names=["weights", "n"])


def trained_further(model: AttentionModel, docs: DataFrame, vocabulary: Vocabulary) -> AttentionModel:
    """Train further on every token of all documents, each in the round that a hash of its id gives.

    In each round the tasks train copies of the model on their own documents of that
    round; the copies' mean, by their numbers of windows, is the next model.
    """
    rows = "weights binary, n long"
    for part in range(ROUNDS):
        rate = ROUND_RATE * (1 - part / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, adam, n, rng = Subwords(vocabulary), _Adam(model), 0, np.random.default_rng(part)
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    before, wanted, scored, _ = windows(own.of_texts(batch.column(0).slice(at, 512)), WINDOW)
                    order = rng.permutation(len(before))
                    for some in np.array_split(order, -(-len(order) // _FURTHER_BATCH)):
                        adam.step(before[some], wanted[some], scored[some], rate)
                    n += len(order)
            if n:
                flat = np.concatenate([w.reshape(-1) for w in adam.model.weights.values()]).astype("f8") * n
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([n])],
                                                 names=["weights", "n"])

        some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part).select("text")
        sums = some.mapInArrow(run, rows).repartition(8).mapInArrow(_summed, rows).collect()
        if sums:
            mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["n"] for r in sums)
            ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
            model.weights = {k: x.reshape(w.shape).astype("f4")
                             for (k, w), x in zip(model.weights.items(), np.split(mean, ends))}
    return model


def _word_rows(rare_only: np.ndarray | None):
    """Counts of many words at a time, or by document for the words that are not in the sorted keys given."""

    def rows(owner: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(words.view(np.int64)), pa.array(counts)],
                                          names=["doc_id", "word", "n"])

    def counted(held: list[np.ndarray], texts: int) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return rows(np.zeros(len(words) + 1, np.int64), np.append(words, _END), np.append(counts, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = [], 0
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, block.last - block.first).to_numpy()
                if rare_only is None:
                    held.append(block.keys)
                    texts += len(ids)
                    if sum(map(len, held)) >= COUNTED_AT_ONCE:
                        yield counted(held, texts)
                        held, texts = [], 0
                    continue
                place = np.minimum(np.searchsorted(rare_only, block.keys), len(rare_only) - 1)
                rare = np.flatnonzero(rare_only[place] != block.keys)
                owner = ids[np.searchsorted(block.bounds, rare, side="right") - 1]
                yield rows(owner, block.keys[rare], np.ones(len(rare), np.int64))
        if texts:
            yield counted(held, texts)

    return run


def score_texts(docs: DataFrame, tokenizer_path: str, folds: int = 10) -> DataFrame:
    """Log-probabilities (base 10) of all texts under the model and under word counts.

    Documents with a CRC-32 of their id divisible by ``folds`` are held out of training.
    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (sum of smoothed
    word log-probabilities) and ``score`` (of the whole text, under the attention model
    and the counts of frequent words together).
    Words are lower-cased (A to Z) runs without ASCII white space. A null text is
    empty and has the end alone. Ids must be distinct and not null; other columns are
    not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    train = docs.where(~out)
    rows = "doc_id long, word long, n long"
    counts = staged(train.mapInArrow(_word_rows(None), rows).groupBy("word").agg(F.sum("n").alias("c")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("c"), "word").limit(FREQUENT).toArrow()
    keys = np.append(top.column("word").to_numpy().view(np.uint64), _END)
    tops = np.append(top.column("c").to_numpy(), 0)
    keys, first = np.unique(keys, return_index=True)
    tops, scale = tops[first], total + 0.1 * (distinct + 1)
    logs = np.log10((tops + 0.1) / scale)

    vocabulary = Vocabulary(tokenizer_path, MERGES)
    n_train = train.count()
    share = min(1.0, SAMPLE / max(n_train, 1))
    some = train.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text").toArrow()
    subwords = Subwords(vocabulary)
    model = trained_further(trained(subwords.of_texts(some.column("text")), subwords.size, subwords.n_starts), train, vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Subwords(vocabulary)
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                n = block.last - block.first
                place = np.minimum(np.searchsorted(keys, block.keys), len(keys) - 1)
                known = (keys[place] == block.keys) & (tops[place] > 0)
                owner = np.repeat(np.arange(n), np.diff(block.bounds))
                base = np.bincount(owner[known], logs[place[known]], n) + logs[0]
                counted = np.insert(np.where(known, 10 ** logs[place], 0), block.bounds[1:], 10 ** logs[0])
                score = text_chances(np.exp(word_chances(model, own, block)), counted,
                                     np.repeat(np.arange(n), np.diff(block.bounds) + 1), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(np.diff(block.bounds) + 1),
                     pa.array(np.bincount(owner[known], minlength=n) + int(tops[0] > 0)), pa.array(base),
                     pa.array(score)], schema=schema)

    scores = docs.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    rare = (docs.mapInArrow(_word_rows(keys), rows).join(counts, "word", "left").groupBy("doc_id").agg(
        F.count("c").alias("known"), F.sum(F.log10((F.coalesce("c", F.lit(0)) + 0.1) / F.lit(float(scale)))).alias("base")))
    return scores.join(rare, "doc_id", "left").select(
        "doc_id", out.alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"), "score")
