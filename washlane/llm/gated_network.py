"""A bidirectional gated recurrent network over words, with attention pooling, in numpy.

Each word enters as two vectors: one of the word itself and the mean of those of
its letter groups, so inflected and invented forms are read by their parts. Words
and groups that the training texts hardly use count as unknown and add nothing.
A text is read in overlapping windows and scores as its highest window.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain, repeat

import numpy as np

WINDOW = 48
STEP = 40            # neighbouring windows share 8 words
WORD_SIZE = 8        # numbers per word vector, and per letter group vector
STATE = 8            # numbers of state per direction
GROUPS = (3, 4)      # letters per group, word edges included
GROUP_BITS = 20
LEAST_TEXTS, LEAST_SHARE = 10, 0.01  # a word or group is known from so many training texts on
KNOWN_WORDS = 150_000  # words whose inputs a task keeps at hand
WINDOWS_AT_ONCE = 2_048
STEPS, BATCH, REFRESH = 240, 32, 60
RATE, VECTOR_RATE = 0.01, 0.5
CHANCE = 4.0         # standard deviations that a word's share in marked texts may lie off by chance
NOT_LETTERS = re.compile(r"[^\w\n]|[\d_]")


def plain(tokens: list[str]) -> list[str]:
    """Lower-case letters of each token; "" where it has none."""
    return NOT_LETTERS.sub("", "\n".join(tokens).lower()).split("\n") if tokens else []


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every letter group or -1, where each word's begin); words follow each other."""
    codes = np.frombuffer((" " + " ".join(words) + " " * max(GROUPS)).encode("utf-32-le"), np.uint32).astype(np.uint64)
    edge = np.flatnonzero(codes == 32)
    starts, end = edge[:len(words)], np.repeat(edge[1:len(words) + 1], np.diff(edge[:len(words) + 1]))
    at, found = np.arange(len(end)), []
    for n in GROUPS:
        value = np.full(len(end), n, np.uint64)
        for k in range(n):
            value = (value + codes[k:k + len(end)]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        found.append(np.where(at + n - 1 <= end, (value >> np.uint64(64 - GROUP_BITS)).astype(np.int64), -1))
    return np.stack(found, axis=1).reshape(-1), starts * len(GROUPS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def cut(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows of ids filled up with 0, how many of them each text has)."""
    n = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), n)
    start = STEP * (np.arange(n.sum()) - (np.cumsum(n) - n)[text])
    inside = start[:, None] + np.arange(WINDOW)
    place = inside + (np.cumsum(sizes) - sizes)[text][:, None]
    return np.where(inside < sizes[text][:, None], ids[np.minimum(place, len(ids) - 1)] if len(ids) else 0, 0), n


class Network:
    """Weights, and the input rows of the words met so far (row 0 fills up short windows)."""

    def __init__(self, vocabulary: dict[str, int], groups: np.ndarray, weights: dict[str, np.ndarray]):
        self.vocabulary, self.groups, self.weights = vocabulary, groups, weights
        self.forget()

    def __getstate__(self):
        return self.vocabulary, self.groups, self.weights

    def __setstate__(self, state):
        self.__init__(*state)

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.inputs = np.zeros((2, 65_536, 3 * STATE), np.float32)

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word row, group rows, where each word's group rows begin); row 0 is unknown."""
        buckets, starts = letter_groups(words)
        rows = np.where(buckets >= 0, self.groups[buckets], 0)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)), rows, starts

    def vectors(self, word: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, known = self.weights, np.maximum(np.add.reduceat(rows > 0, starts, dtype=np.float32), 1)
        return np.concatenate([w["word"][word], np.add.reduceat(w["group"][rows], starts) / known[:, None]], axis=1), known

    def projected(self, *features: np.ndarray) -> np.ndarray:
        """What words add to the gates, forwards and backwards."""
        both = self.vectors(*features)[0] @ self.weights["in"] + self.weights["bias"]
        return both.reshape(-1, 2, 3 * STATE).transpose(1, 0, 2)

    def learn_words(self, tokens: list[str]) -> None:
        at = len(self.rows) + 1
        self.rows.update(zip(tokens, range(at, at + len(tokens)), strict=True))
        if at + len(tokens) > self.inputs.shape[1]:
            self.inputs = np.concatenate([self.inputs, np.zeros((2, at + len(tokens), 3 * STATE), np.float32)], axis=1)
        words = plain(tokens)
        for k in range(0, len(words), 20_000):
            part = words[k:k + 20_000]
            self.inputs[:, at + k:at + k + len(part)] = self.projected(*self.features(part))

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(input rows of all words, words per text)."""
        if len(self.rows) > KNOWN_WORDS:
            self.forget()
        split = [t.split() for t in texts]
        tokens = list(chain.from_iterable(split))
        ids = np.fromiter(map(self.rows.get, tokens, repeat(0)), np.int64, len(tokens))
        unknown = np.flatnonzero(ids == 0)
        words = [tokens[k] for k in unknown]
        self.learn_words(list(dict.fromkeys(words)))
        ids[unknown] = [self.rows[w] for w in words]
        return ids, np.array([len(w) for w in split], np.int64)

    def read(self, inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The score of each window before squashing; ``keep`` collects what training needs."""
        states = np.empty((WINDOW, len(windows), 2 * STATE), np.float32)
        for way, turned in enumerate((windows.T, windows.T[::-1])):
            recur, rows = self.weights["state"][way], inputs[way]
            h, steps = np.zeros((len(windows), STATE), np.float32), []
            for t, ids in enumerate(turned):
                x, g = rows[ids], h @ recur
                gates = sigmoid(x[:, :2 * STATE] + g[:, :2 * STATE])
                r, z, inner = gates[:, :STATE], gates[:, STATE:], g[:, 2 * STATE:]
                n = np.tanh(x[:, 2 * STATE:] + r * inner)
                if keep is not None:
                    steps.append((h, r, z, inner, n))
                h = n + z * (h - n)
                states[-1 - t if way else t, :, STATE * way:STATE * (way + 1)] = h
            if keep is not None:
                keep.append(steps)
        weight = np.where(windows.T > 0, states @ self.weights["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        if keep is not None:
            keep.extend([states, weight, pooled])
        return pooled @ self.weights["out"] + self.weights["shift"][0]

    def window_scores(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.float32), *(self.read(inputs, windows[k:k + WINDOWS_AT_ONCE])
                                                          for k in range(0, len(windows), WINDOWS_AT_ONCE))])

    def scores(self, texts: list[str]) -> np.ndarray:
        """0 to 1 per text; 0 for a text without words."""
        windows, n = cut(*self.ids(texts))
        out, some = np.zeros(len(texts)), n > 0
        if some.any():
            out[some] = sigmoid(np.maximum.reduceat(self.window_scores(self.inputs, windows), (np.cumsum(n) - n)[some]).astype(float))
        return out

    def gradients(self, windows: np.ndarray, goal: np.ndarray, features: tuple) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; ``windows`` holds 1 + the place of a word in ``features``."""
        w, (word, rows, starts) = self.weights, features
        vectors, known = self.vectors(word, rows, starts)
        inputs = np.pad(self.projected(word, rows, starts), ((0, 0), (1, 0), (0, 0)))
        kept: list = []
        error = ((sigmoid(self.read(inputs, windows, kept)) - goal) / len(goal)).astype(np.float32)
        *ways, states, weight, pooled = kept
        found = {"out": pooled.T @ error, "shift": np.array([error.sum()])}
        to_pooled = error[:, None] * w["out"]
        along = np.einsum("tns,ns->tn", states, to_pooled)
        to_weight = weight * (along - (weight * along).sum(axis=0))
        found["attend"] = np.einsum("tn,tns->s", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attend"]
        found["state"], to_inputs = np.zeros_like(w["state"]), np.empty((2, *windows.T.shape, 3 * STATE), np.float32)
        for way, steps in enumerate(ways):
            carried = np.zeros((len(goal), STATE), np.float32)
            for t in reversed(range(WINDOW)):
                place = WINDOW - 1 - t if way else t
                h, r, z, inner, n = steps[t]
                carried = carried + to_states[place, :, STATE * way:STATE * (way + 1)]
                to_n = carried * (1 - z) * (1 - n * n)
                to_r, to_z = to_n * inner * r * (1 - r), carried * (h - n) * z * (1 - z)
                to_gates = np.concatenate([to_r, to_z, to_n * r], axis=1)
                found["state"][way] += h.T @ to_gates
                carried = carried * z + to_gates @ w["state"][way].T
                to_inputs[way, place] = np.concatenate([to_r, to_z, to_n], axis=1)
        place, summed = _summed(windows.T.reshape(-1), np.concatenate(to_inputs.reshape(2, -1, 3 * STATE), axis=1))
        summed = summed[place > 0]
        found["in"], found["bias"] = vectors.T @ summed, summed.sum(axis=0)
        to_vectors = summed @ w["in"].T
        of_groups = np.repeat(to_vectors[:, WORD_SIZE:] / known[:, None], np.diff(np.append(starts, len(rows))), axis=0)
        found["word"], found["group"] = _summed(word, to_vectors[:, :WORD_SIZE]), _summed(rows, of_groups)
        return found


def _summed(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and the sums of their rows."""
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=-1))
    return ids[order][first], np.add.reduceat(values[order], first)


def _used_enough(owned: list[np.ndarray], marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur in enough texts, and how much more often in marked ones than chance explains."""
    values, inverse = np.unique(np.concatenate(owned), return_inverse=True)
    on = np.repeat(marked, [len(x) for x in owned])
    hits, texts = np.bincount(inverse[on], minlength=len(values)), np.bincount(inverse, minlength=len(values))
    expected = texts * marked.mean()
    lean = np.maximum((hits - expected) / np.sqrt(expected * (1 - marked.mean())) - CHANCE, 0)
    enough = (texts >= max(LEAST_TEXTS, LEAST_SHARE * len(marked))) | (lean > 0) & (texts >= 3)
    return values[enough], np.minimum(lean[enough] / CHANCE, 3)


def fit(texts: list[str], marked: list[bool], seed: int = 5) -> Network:
    """Train on texts with words; needs some of both kinds.

    A mark says that something in the text is meant, not where. Training starts
    from the window of each marked text whose words or letter groups are most
    particular to marked texts (their vectors start from that), and moves on to the window the network scores
    highest. Unmarked texts train with any window, the highest of them with that one.
    """
    rng, marked = np.random.default_rng(seed), np.array(marked, bool)
    split = [plain(t.split()) for t in texts]
    counted = Counter(w for words in split for w in words)
    index = {w: k for k, w in enumerate(counted)}
    ids = np.array([index[w] for words in split for w in words], np.int64)
    sizes = np.array([len(w) for w in split], np.int64)
    buckets, starts = letter_groups(list(index))
    ends = np.append(starts[1:], len(buckets))

    own_words = [np.unique(x) for x in np.split(ids, np.cumsum(sizes)[:-1])]
    own_groups = [np.unique(np.concatenate([buckets[starts[k]:ends[k]] for k in words])) for words in own_words]
    used_words, word_lean = _used_enough(own_words, marked)
    used_groups, group_lean = _used_enough([g[g >= 0] for g in own_groups], marked)
    names = list(index)
    vocabulary = {names[k]: row for row, k in enumerate(used_words, 1)}
    groups = np.zeros(1 << GROUP_BITS, np.int32)
    groups[used_groups] = np.arange(1, len(used_groups) + 1)

    def start(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
    weights = {"word": 0.1 * start(len(used_words) + 1, WORD_SIZE), "group": 0.1 * start(len(used_groups) + 1, WORD_SIZE),
               "in": start(2 * WORD_SIZE, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32), "state": start(2, STATE, 3 * STATE),
               "attend": start(2 * STATE), "out": start(2 * STATE), "shift": np.zeros(1, np.float32)}
    for name, lean in (("word", word_lean), ("group", group_lean)):
        weights[name][1:, 0] += lean
        weights[name][0] = 0
    network = Network(vocabulary, groups, weights)

    word, rows, _ = network.features(names)
    lean = np.maximum(np.append(0, word_lean)[word], np.maximum.reduceat(np.append(0, group_lean)[rows], starts))
    windows, n = cut(ids + 1, sizes)
    first, text = np.cumsum(n) - n, np.repeat(np.arange(len(texts)), n)
    rating = np.append(0, lean)[windows].max(axis=1)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items() if k not in ("word", "group")}
    kinds = [np.flatnonzero(marked), np.flatnonzero(~marked)]
    for step in range(1, STEPS + 1):
        if step % REFRESH == 1:
            if step > 1:
                rating = network.window_scores(np.pad(network.projected(word, rows, starts), ((0, 0), (1, 0), (0, 0))), windows)
            best = np.lexsort([-rating, text])[first]
            hard = kinds[1][np.argsort(-rating[best[kinds[1]]], kind="stable")[:max(BATCH, len(kinds[1]) // 20)]]
        yes, no, worst = rng.choice(kinds[0], BATCH), rng.choice(kinds[1], BATCH), rng.choice(hard, BATCH // 2)
        anywhere = first[no] + (rng.random(BATCH) * n[no]).astype(np.int64)
        batch = windows[np.concatenate([best[yes], anywhere, best[worst]])]
        here, local = np.unique(batch, return_inverse=True)
        local = local.reshape(batch.shape) + (here[0] > 0)
        here = here[here > 0] - 1
        lengths = (ends - starts)[here]
        flat = np.repeat(starts[here] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        goal = np.arange(len(batch)) < BATCH
        found = network.gradients(local, goal, (word[here], rows[flat], np.cumsum(lengths) - lengths))
        for k in ("word", "group"):
            changed, g = found.pop(k)
            weights[k][changed] -= VECTOR_RATE * g * (changed > 0)[:, None]
        for k, g in found.items():
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            weights[k] -= (RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network
