"""A small causal self-attention model over subword ids, in numpy.

Every id has its own embedding and its own output weights. Attention over the preceding ids gives a hidden state, from
which a softmax in two steps predicts the next id: first its class, then the id within this class. Ids are numbered by
falling frequency (their rank), and classes are runs of ranks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Ids scored per window, and ids in it: the first ones only give context.
STEP = 32
WINDOW = 48
WIDTH = 16
# Windows multiplied out at once, in scoring and in a step of training.
BATCH = 256
# Exponents from here on are cut, as single precision can't hold the sums of their powers.
LARGEST = 60


def class_bounds(counts: np.ndarray) -> np.ndarray:
    """The first rank of each class, and the number of ranks.

    A class around an id of probability p has about 2 * p ** -0.5 members. Half that size would make the outputs per
    prediction, classes and members of one class, as few as they can be, but every class also costs a step of its own. Ids that never occurred have classes of their
    own: they would fill up the class of the rarest ones, which is worked out whenever one of these is due.
    """
    classes = np.cumsum(np.sqrt(counts / counts.sum()) / 2).astype(int) + (counts < 1)
    return np.append(np.flatnonzero(np.diff(classes, prepend=-1)), len(counts))


@dataclass
class Weights:
    """The bounds of the classes and everything that training changes; rows of ``embed`` and ``inner`` are ranks, those of ``outer`` classes."""

    bounds: np.ndarray
    embed: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    outer: np.ndarray
    inner: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Weights:
        """Weights that predict every id by its frequency alone; ``counts`` are sorted by rank."""
        draw = np.random.default_rng(8)

        def normal(*shape: int) -> np.ndarray:
            return draw.standard_normal(shape).astype(np.float32)

        bounds = class_bounds(counts)
        mass = np.add.reduceat(counts, bounds[:-1])
        # The last weight of each output is added whatever the hidden state.
        outer, inner = normal(len(mass), WIDTH + 1) / 50, normal(len(counts), WIDTH + 1) / 50
        outer[:, -1] = np.log(mass / mass.sum())
        inner[:, -1] = np.log(counts / np.repeat(mass, np.diff(bounds)))
        # The last embedding stands for what comes before a text.
        return cls(bounds, normal(len(counts) + 1, WIDTH) / 2, *(normal(WIDTH, WIDTH) / 6 for _ in range(4)),
                   np.zeros(WINDOW, np.float32), outer, inner)

    def arrays(self) -> list[np.ndarray]:
        return [self.embed, self.query, self.key, self.value, self.own, self.distance, self.outer, self.inner]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()])

    def filled(self, values: np.ndarray) -> Weights:
        """Weights of the same shapes with these values."""
        cuts = np.cumsum([a.size for a in self.arrays()])[:-1]
        return Weights(self.bounds, *(v.reshape(a.shape).astype(np.float32) for v, a in zip(np.split(values, cuts), self.arrays())))


_BACK = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)
_FUTURE = np.where(_BACK < 0, np.float32(-1e9), np.float32(0))


def _exponentials(x: np.ndarray, bound: float) -> np.ndarray:
    """e to the power of x, in place; ``bound`` is a value that x can't pass, and far too large ones are cut."""
    if not bound < LARGEST:
        np.minimum(x, LARGEST, out=x)
    return np.exp(x, out=x)


def _attend(w: Weights, windows: np.ndarray) -> tuple:
    """The hidden state after each of the last STEP ids, and what the gradient needs."""
    x = np.take(w.embed, windows, axis=0)
    flat, late = x.reshape(-1, WIDTH), x[:, -STEP:].reshape(-1, WIDTH)
    asks = late @ np.hstack([w.query * np.float32(WIDTH**-0.5), w.own])
    tells = (flat @ np.hstack([w.key, w.value])).reshape(len(x), WINDOW, 2 * WIDTH)
    q, k, v = asks[:, :WIDTH].reshape(len(x), STEP, WIDTH), tells[:, :, :WIDTH], tells[:, :, WIDTH:]
    attention = q @ k.transpose(0, 2, 1)
    attention += w.distance[np.maximum(_BACK, 0)] + _FUTURE
    longest = [np.einsum("bij,bij->bi", a, a).max() for a in (q, k)]
    _exponentials(attention, np.sqrt(longest[0] * longest[1]) + w.distance.max())
    # The shares of attention are these values by their sums; whatever is narrower gets divided in their place.
    part = 1 / (attention @ np.ones((WINDOW, 1), np.float32))
    hidden = np.ones((len(late), WIDTH + 1), np.float32)
    np.tanh((attention @ v * part).reshape(-1, WIDTH) + asks[:, WIDTH:], out=hidden[:, :-1])
    return x, late, q, k, v, attention, part, hidden


def _softmax(hidden: np.ndarray, outputs: np.ndarray, wanted: np.ndarray, learn: bool) -> tuple:
    """The logarithm of the wanted outputs' probabilities; to learn, also the loss's gradient by hidden and outputs."""
    # Hidden states lie between -1 and 1.
    p = _exponentials(hidden @ outputs.T, np.abs(outputs).sum(axis=1).max())
    rows = np.arange(len(p))
    picked, total = p[rows, wanted], p @ np.ones(p.shape[1], np.float32)
    found = np.log(np.maximum(picked, np.float32(1e-37))) - np.log(total)
    if not learn:
        return (found,)
    p[rows, wanted] -= total
    part = 1 / total[:, None]
    return found, p @ outputs * part, p.T @ (hidden * part)


def _predict(w: Weights, hidden: np.ndarray, ranks: np.ndarray, learn: bool = False) -> tuple:
    """The natural logarithm of each rank's probability; to learn, also the loss's gradient by hidden, outer and inner."""
    kind = np.searchsorted(w.bounds, ranks, "right") - 1
    # Sorted by class, the members of one class are a slice.
    order = np.argsort(kind.astype(np.int16), kind="stable")
    kind, ranks, hidden = kind[order], ranks[order], hidden[order]
    found, *gradients = _softmax(hidden, w.outer, kind, learn)
    if learn:
        d_inner = np.zeros((w.bounds[kind[-1] + 1], WIDTH + 1), np.float32)
    cuts = np.searchsorted(kind, np.arange(len(w.bounds)))
    for c in np.flatnonzero(np.diff(cuts)):
        rows, members = slice(cuts[c], cuts[c + 1]), slice(w.bounds[c], w.bounds[c + 1])
        more, *changes = _softmax(hidden[rows], w.inner[members], ranks[rows] - w.bounds[c], learn)
        found[rows] += more
        if learn:
            gradients[0][rows] += changes[0]
            d_inner[members] = changes[1]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return (found[back], gradients[0][back], gradients[1], d_inner) if learn else (found[back],)


def log_probabilities(w: Weights, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The natural logarithm of each target's probability, 0 for those below 0."""
    asked = np.flatnonzero(targets.ravel() >= 0)
    found = np.zeros(targets.size)
    found[asked] = _predict(w, _attend(w, windows)[-1][asked], targets.ravel()[asked])[0]
    return found.reshape(targets.shape)


def gradient(w: Weights, windows: np.ndarray, targets: np.ndarray) -> tuple[float, list]:
    """The mean loss over the targets that aren't below 0 and its gradient, each with the rows that it is for."""
    x, late, q, k, v, attention, part, hidden = _attend(w, windows)
    asked = np.flatnonzero(targets.ravel() >= 0)
    found, d_asked, d_outer, d_inner = _predict(w, hidden[asked], targets.ravel()[asked], learn=True)
    share = np.float32(1 / len(asked))
    d_state = np.zeros_like(late)
    d_state[asked] = d_asked[:, :-1] * share
    d_state *= 1 - hidden[:, :-1] ** 2
    d_mixed = d_state.reshape(len(x), STEP, WIDTH) * part
    d_scores = d_mixed @ v.transpose(0, 2, 1)
    d_scores -= np.einsum("bij,bij->bi", d_scores, attention)[:, :, None] * part
    d_scores *= attention
    d_distance = np.bincount(np.maximum(_BACK, 0).ravel(), d_scores.sum(axis=0).ravel(), WINDOW).astype(np.float32)
    d_asks = np.concatenate([(d_scores @ k).reshape(-1, WIDTH) * np.float32(WIDTH**-0.5), d_state], axis=1)
    d_tells = np.concatenate([d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_mixed], axis=2)
    d_tells = d_tells.reshape(-1, 2 * WIDTH)
    d_x = (d_tells @ np.hstack([w.key, w.value]).T).reshape(x.shape)
    d_x[:, -STEP:] += (d_asks @ np.hstack([w.query, w.own]).T).reshape(len(x), STEP, WIDTH)
    order = np.argsort(windows.ravel().astype(np.uint16), kind="stable")
    ranks, first = np.unique(windows.ravel()[order], return_index=True)
    d_embed = np.add.reduceat(d_x.reshape(-1, WIDTH).T[:, order], first, axis=1).T
    (d_query, d_own), (d_key, d_value) = (
        np.hsplit(a.T @ d, 2) for a, d in ((late, d_asks), (x.reshape(-1, WIDTH), d_tells)))
    all_ = slice(None)
    return -float(found.mean()), [
        (ranks, d_embed), (all_, d_query), (all_, d_key), (all_, d_value), (all_, d_own), (all_, d_distance),
        (all_, d_outer * share), (slice(len(d_inner)), d_inner * share)]


class Trainer:
    """Adam over batches of windows; changes the weights in place."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.moments = [(np.zeros_like(a), np.zeros_like(a)) for a in weights.arrays()]

    def train(self, windows: np.ndarray, targets: np.ndarray, size: int = BATCH) -> float:
        """One pass over the windows; returns the mean loss."""
        losses = []
        for start in range(0, len(windows), size):
            self.step += 1
            loss, gradients = gradient(self.weights, windows[start:start + size], targets[start:start + size])
            losses.append(loss)
            rate = self.rate * (1 - 0.98**self.step) ** 0.5 / (1 - 0.9**self.step)
            for a, (m, s), (at, g) in zip(self.weights.arrays(), self.moments, gradients):
                m[at] = mean = 0.9 * m[at] + 0.1 * g
                s[at] = square = 0.98 * s[at] + 0.02 * g * g
                a[at] -= rate * mean / (np.sqrt(square) + 1e-8)
        return float(np.mean(losses)) if losses else 0.0


class LanguageModel:
    """Ranks and weights together; ``counts`` holds how often each id occurs in the training texts."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.rank = np.empty(len(counts), np.int64)
        self.rank[order] = np.arange(len(counts))
        self.weights = Weights.start(counts[order] + 0.01)

    def windows(self, texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranks in overlapping windows, the ranks to predict in them, -1 beyond a text's end, and windows per text."""
        before, parts, wanted, number = WINDOW - STEP, [], [], []
        for ids in texts:
            n = -(-(len(ids) + 1) // STEP)
            ranks = np.full(before + n * STEP, len(self.rank))
            ranks[before] = self.rank[end]
            targets = np.full(n * STEP, -1)
            targets[:len(ids)], targets[len(ids)] = self.rank[ids], self.rank[end]
            ranks[before + 1:before + 1 + len(ids)] = targets[:len(ids)]
            parts.append(np.lib.stride_tricks.sliding_window_view(ranks, WINDOW)[::STEP])
            wanted.append(targets.reshape(n, STEP))
            number.append(n)
        return np.concatenate(parts), np.concatenate(wanted), np.array(number)

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        windows, targets, number = self.windows(texts, end)
        sums = np.concatenate([log_probabilities(self.weights, windows[n:n + BATCH], targets[n:n + BATCH]).sum(axis=1)
                               for n in range(0, len(windows), BATCH)])
        return np.add.reduceat(sums, np.cumsum(number) - number) / np.log(10)
