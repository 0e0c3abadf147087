"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training texts. The ``FREQUENT`` most frequent ones are
outputs of the network; all others are known to it by a class of word endings.
Output is factored: first the class of the next word, then the word within it,
by a softmax for frequent words and by corpus counts for the rest. So every word
of the corpus has its own probability, and each class leaves some for unseen words.

Training cuts texts into windows and backpropagates within them. Every window trains
the network once, in one of a few rounds. In a round, windows are dealt to trainers
that each start from the same weights and whose results are averaged. Scoring reads
texts of any length from start to end: the state is carried on from window to window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.storage import checkpointed
from releaselab.llm.sums import array_sum
from releaselab.llm.words import mix, slices, words_and_endings

#: Frequent words with outputs of their own, in classes of GROUP; classes of endings for all other words.
FREQUENT, GROUP, ENDINGS = 1024, 64, 64
#: Words whose counts every task has at hand; rarer ones are joined.
AT_HAND = 1 << 16
CLASSES = FREQUENT // GROUP + ENDINGS
INPUTS = FREQUENT + ENDINGS
STATE, WINDOW, LANES = 32, 24, 128
#: Rounds that share out all windows, evenly over each text.
ROUNDS, RATE = 3, 4e-3
#: Windows of one trainer in a round.
TRAINER = 40_000
#: Words of a window in scoring, over all texts that are read side by side; bytes of these texts.
READ, SIDE_BY_SIDE = 1 << 14, 1 << 23
SMOOTHING = 0.1
PADDING = -1  # fills the last window of a text
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
_SCALE = 1 / np.log(10)
_CLASS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an ``END`` per text, the class of each word's ending, and the n + 1 bounds."""
    hashes, endings, bounds = words_and_endings(texts)
    classes = _CLASS[endings]
    ends = bounds[1:]
    return np.insert(hashes, ends, END), np.insert(classes, ends, 0), bounds + np.arange(len(bounds))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by hash with their counts, and what is left for the others. Under 2 MB."""

    hashes: np.ndarray  # sorted; AT_HAND at most
    counts: np.ndarray
    outputs: np.ndarray  # place among the network's outputs, or -1
    classes: np.ndarray  # mass of each ending's class over words without outputs
    output_counts: np.ndarray
    words: int
    distinct: int

    @property
    def mass(self) -> float:
        return self.words + SMOOTHING * (self.distinct + 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count at hand (0: none) and output (-1: none) of each word."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.outputs[at], -1)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0):
            hashes, endings, _ = tokens(part.column(0))
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(counts)],
                                             ["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of all words and text ends in the one text column."""
    counted = texts.mapInArrow(_counts, "word long, ending int, n long")
    return checkpointed(counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    level = F.floor(F.log2("n") * 8).cast("int")
    least, taken = 1 << 30, 0
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("d")).collect(), reverse=True):
        taken += r.d
        if taken > AT_HAND:
            break
        least = r.level
    top = sorted(counts.where(level >= least).collect(), key=lambda r: (-r.n, r.word))  # AT_HAND words at most
    by_ending = {r.ending: (r.n, r.d) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("d")).collect()}
    words, distinct = (sum(x[i] for x in by_ending.values()) for i in (0, 1))
    classes = np.zeros(ENDINGS)
    for ending, (n, d) in by_ending.items():
        classes[ending] = n + SMOOTHING * d
    output_counts = np.full(FREQUENT, SMOOTHING)
    for place, r in enumerate(top[:FREQUENT]):
        classes[r.ending] -= r.n + SMOOTHING
        output_counts[place] += r.n
    hashes = np.array([r.word for r in top], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    places = np.where(np.arange(len(top)) < FREQUENT, np.arange(len(top)), -1)
    return Vocabulary(hashes[order], np.array([r.n for r in top], np.int64)[order], places[order],
                      np.maximum(classes, 0) + SMOOTHING, output_counts, words, distinct)


def _level(scores: np.ndarray) -> np.ndarray:
    """Scores whose exponentials neither overflow nor vanish, in place. Maxima of short rows are slow, so they are taken off only if needed."""
    if scores.size and not -80 < scores.min() <= scores.max() < 80:
        scores -= scores.max(1, keepdims=True)
    return scores


def _score_slopes(scores: np.ndarray, targets: np.ndarray, scale: np.float32) -> np.ndarray:
    """Slopes of each row's negative log-likelihood times ``scale``, in place: its probabilities, less 1 at the target."""
    np.exp(_level(scores), out=scores)
    scores *= scale / _row_sums(scores)
    scores[np.arange(len(targets)), targets] -= scale
    return scores


def _log_softmax_at(scores: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log probability of one place in each row. The scores are overwritten."""
    own = _level(scores)[np.arange(len(places)), places]
    return own - np.log(_row_sums(np.exp(scores, out=scores))[:, 0])


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums of short rows, as a column; a product with ones is several times as fast as ``sum``."""
    return x @ np.ones((x.shape[1], 1), x.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of each value, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Network:
    """One gated recurrent layer with a class softmax and a word softmax. Weights lie in one flat array."""

    shapes = ((INPUTS + 1, 3 * STATE), (STATE, 2 * STATE), (STATE, STATE), (STATE, CLASSES), (CLASSES,), (FREQUENT, STATE), (FREQUENT,))

    def __init__(self, flat: np.ndarray) -> None:
        self.flat, low, parts = flat, 0, []
        for shape in self.shapes:
            size = int(np.prod(shape))
            parts.append(flat[low:low + size].reshape(shape))
            low += size
        self.inputs, self.gates, self.candidate, self.to_class, self.class_bias, self.to_word, self.word_bias = parts

    @classmethod
    def begin(cls, known: Vocabulary) -> Network:
        """Random weights, with biases at the corpus frequencies."""
        pick = np.random.default_rng(3)
        net = cls(np.zeros(sum(int(np.prod(s)) for s in cls.shapes), np.float32))
        for weights, size in ((net.inputs, 0.3), (net.gates, STATE ** -0.5), (net.candidate, STATE ** -0.5)):
            weights[:] = pick.normal(0, size, weights.shape)
        net.class_bias[:] = np.log(np.concatenate([known.output_counts.reshape(-1, GROUP).sum(1), known.classes]) / known.mass)
        net.word_bias[:] = np.log(known.output_counts / known.mass)
        return net

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Next state, gates (update, then reset) and candidate, from the input weights of the words read."""
        gates = state @ self.gates
        gates += given[:, :2 * STATE]
        _sigmoid(gates)
        new = (gates[:, STATE:] * state) @ self.candidate
        new += given[:, 2 * STATE:]
        np.tanh(new, out=new)
        return state + gates[:, :STATE] * (new - state), gates, new

    def likelihood(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target: a frequent word, or the class of a rare one."""
        frequent = targets < FREQUENT
        classes = np.where(frequent, targets // GROUP, targets - FREQUENT + FREQUENT // GROUP)
        scores = states @ self.to_class
        scores += self.class_bias
        out = _log_softmax_at(scores, classes)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(FREQUENT // GROUP + 1))
        for group, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if high > low:
                own = order[low:high]
                part = slice(group * GROUP, (group + 1) * GROUP)
                out[own] += _log_softmax_at(states[own] @ self.to_word[part].T + self.word_bias[part], targets[own] % GROUP)
        return out

    def slopes(self, words: np.ndarray) -> np.ndarray:
        """Gradient of the mean negative log-likelihood of windows (a row each), backpropagated through all their steps.

        ``PADDING`` at the end of a window is no target and changes nothing.
        """
        lanes, length = len(words), words.shape[1] - 1
        out, targets = Network(np.zeros_like(self.flat)), words[:, 1:].T.ravel()
        read = np.where(words[:, :-1] == PADDING, INPUTS, words[:, :-1]).T
        given, state = self.inputs[read], np.zeros((length + 1, lanes, STATE), np.float32)
        gates, new = np.empty((length, lanes, 2 * STATE), np.float32), np.empty((length, lanes, STATE), np.float32)
        for t in range(length):
            state[t + 1], gates[t], new[t] = self.step(given[t], state[t])

        # Targets in the order of their classes, so that each class is one slice.
        frequent = targets < FREQUENT
        classes = np.where(frequent, targets // GROUP, targets - FREQUENT + FREQUENT // GROUP)
        live = np.argsort(classes.astype(np.int16), kind="stable")
        live = live[np.count_nonzero(targets == PADDING):]  # their class is -1
        states, targets, classes = state[1:].reshape(-1, STATE)[live], targets[live], classes[live]
        scale = np.float32(1 / len(targets))
        d = _score_slopes(states @ self.to_class + self.class_bias, classes, scale)
        out.to_class[:], out.class_bias[:] = states.T @ d, d.sum(0)
        at_live = d @ self.to_class.T
        bounds = np.searchsorted(classes, np.arange(FREQUENT // GROUP + 1))
        for group, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if high > low:
                part = slice(group * GROUP, (group + 1) * GROUP)
                d = _score_slopes(states[low:high] @ self.to_word[part].T + self.word_bias[part], targets[low:high] % GROUP, scale)
                out.to_word[part], out.word_bias[part] = d.T @ states[low:high], d.sum(0)
                at_live[low:high] += d @ self.to_word[part]
        back = np.zeros((length * lanes, STATE), np.float32)
        back[live] = at_live
        back = back.reshape(length, lanes, STATE)

        before, update, reset = state[:-1], gates[..., :STATE], gates[..., STATE:]
        kept, to_new = 1 - update, update * (1 - new * new)
        to_update, to_reset = (new - before) * update * kept, before * reset * (1 - reset)
        carried = np.zeros((lanes, STATE), np.float32)
        for t in range(length - 1, -1, -1):
            d, slope = carried + back[t], given[t]  # the input weights have been used; their slopes take their place
            np.multiply(d, to_new[t], out=slope[:, 2 * STATE:])
            d_reset = slope[:, 2 * STATE:] @ self.candidate.T
            np.multiply(d, to_update[t], out=slope[:, :STATE])
            np.multiply(d_reset, to_reset[t], out=slope[:, STATE:2 * STATE])
            carried = slope[:, :2 * STATE] @ self.gates.T
            carried += d * kept[t]
            carried += d_reset * reset[t]
        read, given = read.ravel(), given.reshape(-1, 3 * STATE)
        out.gates[:] = before.reshape(-1, STATE).T @ given[:, :2 * STATE]
        out.candidate[:] = (reset * before).reshape(-1, STATE).T @ given[:, 2 * STATE:]
        order = np.argsort(read.astype(np.int16), kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(read[order]) > 0])
        out.inputs[read[order][starts]] = np.add.reduceat(given[order], starts)
        return out.flat

    def train(self, windows: np.ndarray) -> None:
        """One pass over windows by Adam."""
        mean, square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        for turn, low in enumerate(range(0, len(windows), LANES), 1):
            g = self.slopes(windows[low:low + LANES])
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.flat -= RATE * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-6)


def _network_words(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word as the network sees it, its count at hand, its hash, and the bounds of texts."""
    hashes, endings, bounds = tokens(texts)
    counts, outputs = known.find(hashes)
    return np.where(outputs >= 0, outputs, FREQUENT + endings), counts, hashes, bounds


def _as_read(known):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                words, _, hashes, bounds = _network_words(part.column(0), known.value)
                lengths = np.diff(bounds)
                keys = mix(hashes[bounds[:-1]] + (lengths + np.arange(len(lengths))).astype(np.uint64)) >> np.uint64(2)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), _binary(words, bounds)], ["key", "words"])
    return run


def _binary(words: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value of 16-bit numbers for each run of words."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(words.astype(np.int16))])


def _windows(turn: int):
    """The windows of one round, from texts as the network reads them.

    Each begins with the word before it. A text's last window is filled up with ``PADDING``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words = np.frombuffer(b"".join(part.column(1).to_pylist()), np.int16)
                bounds = np.append(0, np.cumsum(pc.binary_length(part.column(1)).to_numpy() // 2))
                key, cut = part.column(0).to_numpy(), -(-np.diff(bounds) // WINDOW)
                first = (turn - key) % ROUNDS
                counts = np.maximum(-((first - cut) // ROUNDS), 0)
                owner = np.repeat(np.arange(len(counts)), counts)
                number = first[owner] + ROUNDS * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
                at = (bounds[owner] + number * WINDOW - 1)[:, None] + np.arange(WINDOW + 1)
                rows = np.where(at < bounds[owner + 1][:, None], words[np.minimum(at, len(words) - 1)], np.int16(PADDING))
                rows[number == 0, 0] = INPUTS  # the start of a text
                keys = (mix((key[owner] + number).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), _binary(rows, np.arange(len(rows) + 1) * (WINDOW + 1))], ["key", "window"])
    return run


def train_network(texts: DataFrame, known: Vocabulary) -> Network:
    """Train on every window of the one text column; more text means more windows and trainers."""
    spark = texts.sparkSession
    read = checkpointed(texts.mapInArrow(_as_read(spark.sparkContext.broadcast(known)), "key long, words binary"))
    count = read.agg(F.sum(F.ceil(F.octet_length("words") / (2 * WINDOW)))).first()[0] or 0
    net, trainers = Network.begin(known), max(1, -(-count // (ROUNDS * TRAINER)))
    for turn in range(ROUNDS if count else 0):
        start = spark.sparkContext.broadcast(net.flat)

        def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = Network(start.value.copy()), 0
            for batch in batches:
                rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int16).reshape(-1, WINDOW + 1).astype(np.int64)
                own.train(rows)
                seen += len(rows)
            if seen:
                change = np.append((own.flat - start.value) * np.float32(seen), np.float32(seen))
                yield pa.RecordBatch.from_arrays([pa.array([change.tobytes()], pa.binary())], ["values"])

        windows = read.mapInArrow(_windows(turn), "key long, window binary")
        dealt = windows.repartition(trainers, F.xxhash64("key", F.lit(turn))).sortWithinPartitions(F.xxhash64("key", F.lit(turn)))
        total = array_sum(dealt.select("window").mapInArrow(trained, "values binary"), np.float32)
        if total is not None:  # a few windows leave rounds without any
            net = Network(net.flat + total[:-1] / total[-1])
    return net


def read_through(net: Network, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of every word, each text read from its start with the state carried on."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    out, state = np.zeros(len(words), np.float64), np.zeros((len(order), STATE), np.float32)
    last = np.full(len(order), INPUTS)
    states, places, held = [], [], 0
    longest = int(lengths.max(initial=0))
    reading = len(order) - np.cumsum(np.bincount(lengths, minlength=longest))  # texts with more than t words, which come first
    for t in range(longest):
        live = int(reading[t])
        state[:live] = net.step(net.inputs[last[:live]], state[:live])[0]
        states.append(state[:live].copy())
        places.append(starts[:live] + t)
        last[:live] = words[places[-1]]
        held += live
        if held >= READ or t == longest - 1:
            places = np.concatenate(places)
            out[places] = net.likelihood(np.concatenate(states), words[places])
            states, places, held = [], [], 0
    return out


def _scores(known, net):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SIDE_BY_SIDE):
                vocabulary_ = known.value
                words, counts, hashes, bounds = _network_words(part.column(1), vocabulary_)
                score = read_through(Network(net.value), words, bounds) * _SCALE
                base = np.log10((counts + SMOOTHING) / vocabulary_.mass)
                ending = words - FREQUENT
                inside = np.log10((counts + SMOOTHING) / vocabulary_.classes[np.maximum(ending, 0)])
                # Words that aren't at hand count as unseen here; the join adds what their counts change.
                score += np.where(ending >= 0, inside, 0)
                rare = np.flatnonzero(counts == 0)
                sums = lambda x: np.add.reduceat(x, bounds[:-1])
                cuts = np.searchsorted(rare, bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds)), pa.array(sums((counts > 0).astype(np.int64))), pa.array(sums(base)), pa.array(sums(score)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare].view(np.int64)))],
                    ["id", "n_tokens", "n_known", "base_score", "score", "rare"])
    return run


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each whole text under a model learned from ``training`` (same text column).

    Returns ``id_col``, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score (from word frequencies alone) and score (the
    model's). Null texts are empty ones, which have an end only. Repeated rows
    are scored each. Without training texts all words are unseen.
    """
    sc = docs.sparkSession.sparkContext
    counts = count_words(training.select(text_col))
    known = vocabulary(counts)
    net = train_network(training.select(text_col), known)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col))
    id_type = texts.schema["id"].dataType.simpleString()
    scored = checkpointed(texts.mapInArrow(
        _scores(sc.broadcast(known), sc.broadcast(net.flat)),
        f"id {id_type}, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    # A word that isn't at hand is rare, so none of these keys is hot.
    gain = F.log10((F.col("n") + SMOOTHING) / SMOOTHING)
    more = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(gain).alias("gain")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return (scored.drop("rare").join(more, "row", "left")
            .select(F.col("id").alias(id_col), "n_tokens", plus("n_known", "more_known"), F.lit(known.words).cast("long").alias("train_tokens"),
                    plus("base_score", "gain"), plus("score", "gain")))
