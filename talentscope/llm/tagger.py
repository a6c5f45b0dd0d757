"""A linear-chain conditional random field over tokens with numbered features, in numpy.

A sequence of tokens is scored by a weight per active feature and tag, and by one per pair of
neighbouring tags. Training maximises the likelihood of labelled sequences; tagging finds each
sequence's best tags by Viterbi's algorithm, for many sequences of similar length at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEVER = -1e4
STEPS = 120
RATE = 0.1
DECAY = 1e-4
#: Tokens that are tagged together.
BATCH_TOKENS = 20_000


@dataclass(frozen=True)
class Chain:
    """weights: features x tags; moves: tags x tags (from, to); first: tags that may begin a sequence."""

    weights: np.ndarray
    moves: np.ndarray
    first: np.ndarray

    def tags(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tags of sequences that stand one after another (tokens x active features)."""
        scores = self.weights[features].sum(axis=1)
        starts, out = np.cumsum(lengths) - lengths, np.zeros(len(features), np.int8)
        order, at = np.argsort(lengths, kind="stable"), 0
        while at < len(order):
            # The longest sequence of a batch sets its width, so the batch ends before it gets too wide.
            widths = lengths[order[at:]] * np.arange(1, len(order) - at + 1)
            chosen = order[at : at + max(1, int(np.searchsorted(widths, BATCH_TOKENS, side="right")))]
            at += len(chosen)
            place, real = _places(starts[chosen], lengths[chosen])
            out[place[real]] = self._viterbi(np.where(real[:, :, None], scores[place], 0.0), lengths[chosen])[real]
        return out

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        n, width, _ = scores.shape
        best, back = scores[:, 0] + self.first, np.zeros(scores.shape, np.int8)
        last = best
        for t in range(1, width):
            options = best[:, :, None] + self.moves
            back[:, t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[:, t]
            last = np.where((lengths == t + 1)[:, None], best, last)
        tags = np.zeros((n, width), np.int8)
        now = last.argmax(axis=1)
        for t in range(width - 1, -1, -1):
            inside = t < lengths
            tags[inside, t] = now[inside]
            now = np.where(inside, back[np.arange(n), t, now], now)
        return tags


def _places(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side: each cell's token, and whether the sequence reaches it."""
    steps = np.arange(lengths.max())
    real = steps < lengths[:, None]
    return np.where(real, starts[:, None] + steps, starts[:, None]), real


def train(features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, n_features: int, allowed: np.ndarray, first: np.ndarray) -> Chain:
    """Fit a chain to labelled sequences that stand one after another.

    allowed (tags x tags) and first (tags) say which moves and beginnings exist. Each step
    compares the expected counts of features and moves with the observed ones.
    """
    n_tags = len(first)
    banned, start = np.where(allowed, 0.0, NEVER), np.where(first, 0.0, NEVER)
    weights = np.zeros((n_features, n_tags))
    moves = np.zeros((n_tags, n_tags))
    if not len(lengths):
        return Chain(weights, banned, start)
    place, real = _places(np.cumsum(lengths) - lengths, lengths)
    n, width = place.shape
    used, column = np.unique(features, return_inverse=True)
    column = column.reshape(features.shape)
    follows = np.ones(len(tags), bool)
    follows[np.cumsum(lengths)[:-1]] = follows[0] = False
    pairs = np.zeros((n_tags, n_tags))
    np.add.at(pairs, (tags[np.flatnonzero(follows) - 1], tags[follows]), 1)
    theta = np.zeros((len(used) + n_tags, n_tags))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    observed = np.eye(n_tags)[tags]
    for step in range(1, STEPS + 1):
        scores = theta[: len(used)][column].sum(axis=1)
        emit = np.where(real[:, :, None], np.exp(scores - scores.max(axis=1, keepdims=True))[place], 1.0)
        chain = np.where(allowed, np.exp(theta[len(used) :]), 0.0)
        forward, backward = np.zeros((n, width, n_tags)), np.ones((n, width, n_tags))
        forward[:, 0] = emit[:, 0] * first
        forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, width):
            ahead = forward[:, t - 1] @ chain * emit[:, t]
            forward[:, t] = np.where(real[:, t, None], ahead / ahead.sum(axis=1, keepdims=True), forward[:, t - 1])
        expected = np.zeros_like(pairs)
        for t in range(width - 1, 0, -1):
            behind = emit[:, t] * backward[:, t]
            after = behind @ chain.T
            before = forward[:, t - 1] * (real[:, t] / (forward[:, t - 1] * after).sum(axis=1))[:, None]
            expected += chain * (before.T @ behind)
            behind = after
            backward[:, t - 1] = np.where(real[:, t, None], behind / behind.sum(axis=1, keepdims=True), backward[:, t])
        chance = forward * backward
        chance /= chance.sum(axis=2, keepdims=True)
        slope = np.zeros((len(tags), n_tags))
        slope[place[real]] = chance[real]
        slope -= observed
        gradient = np.zeros_like(theta)
        for tag in range(n_tags):
            gradient[: len(used), tag] = np.bincount(column.ravel(), np.repeat(slope[:, tag], column.shape[1]), len(used))
        gradient[len(used) :] = expected - pairs
        gradient = gradient / len(lengths) + DECAY * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[used] = theta[: len(used)]
    return Chain(weights, theta[len(used) :] + banned, start)
