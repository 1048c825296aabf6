"""A small causal self-attention language model, in numpy.

Position t predicts the symbol that follows from its own embedding and from a weighted sum over
the embeddings up to t. The weights are a softmax of query-key products plus a bias per
distance. Symbols are numbered from the commonest to the rarest and dealt to classes of
neighbours. The same state predicts first the class of the next symbol and then the symbol
within it, so a prediction takes far fewer products than there are symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW, STRIDE = 32, 24
LEAD = WINDOW - STRIDE
LIMIT = np.float32(60)
# rows are the positions looked at, columns those that look
_DISTANCE = np.arange(LEAD, WINDOW) - np.arange(WINDOW)[:, None]
_FUTURE = _DISTANCE < 0
_DISTANCE = np.abs(_DISTANCE)


def windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over a sequence: inputs, and for their last ``STRIDE`` positions what
    follows each and whether it counts. Every symbol but the first is predicted once, from at
    least ``LEAD`` symbols before it; before the first, its own kind is repeated."""
    padded = np.concatenate([np.repeat(symbols[:1], LEAD), symbols])
    last = len(padded) - 2
    at = np.arange(0, len(symbols) - 1, STRIDE)[:, None] + np.arange(WINDOW)
    counted = at[:, LEAD:] <= last
    at = np.minimum(at, last)
    return padded[at], padded[at[:, LEAD:] + 1], counted


def _pieces(x: np.ndarray) -> np.ndarray:
    """The rows of a stack in fewer, larger pieces: products of a few hundred rows are the fastest."""
    return x.reshape(-1, x.shape[1] * (8 if len(x) % 8 == 0 else 1), x.shape[2])


def _times(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``x @ by`` for stacked ``x``."""
    return (_pieces(x) @ by).reshape(*x.shape[:2], -1)


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials of ``x``, held within ``LIMIT`` so that no sum overflows or vanishes; changes ``x``."""
    if x.size and (x.max() > LIMIT or x.min() < -LIMIT):
        np.clip(x, -LIMIT, LIMIT, out=x)
    return np.exp(x, out=x)


def _log_share(logits: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Natural logarithm of the softmax at one place of each column; changes ``logits``."""
    parts = _exp(logits)
    return np.log(parts[of, np.arange(len(of))]) - np.log(parts.sum(axis=0))


def _error(logits: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The softmax of each column less 1 at its right place; changes ``logits``."""
    parts = _exp(logits)
    parts *= 1 / parts.sum(axis=0)
    parts[of, np.arange(len(of))] -= 1
    return parts


class Attention:
    """``counts``: how often each symbol occurs, falling. Before any step, the model gives every
    symbol its share of these counts, whatever precedes it."""

    #: Parameters that steps change.
    LEARNED = ("embedding", "symbols", "classes", "mix", "distance")

    def __init__(self, counts: np.ndarray, width: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        share = counts / counts.sum()
        # sizes of 1 / sqrt(share) take the fewest products per prediction
        steps = np.floor(np.cumsum(np.sqrt(share))).astype(np.int64)
        self.of = np.cumsum(np.diff(steps, prepend=steps[0]) > 0).astype(np.uint16)
        self.edges = np.searchsorted(self.of, np.arange(int(self.of[-1]) + 2))
        whole = np.add.reduceat(share, self.edges[:-1])
        self.embedding = rng.normal(0, 0.5, (len(counts), width)).astype(np.float32)
        # the last column is for a state's constant 1
        self.symbols, self.classes = (np.hstack([np.zeros((len(s), width)), np.log(s)[:, None]]).astype(np.float32)
                                      for s in (share / whole[self.of], whole))
        # from an embedding to its query, key and value, and to its own part of the state
        self.mix = np.hstack([*(rng.normal(0, 0.25, (width, width)) for _ in range(3)), np.eye(width)]).astype(np.float32)
        self.distance = np.zeros(WINDOW, dtype=np.float32)

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = self.embedding.take(x, axis=0)
        query, key, value, own = np.split(_times(seen, self.mix), 4, axis=2)
        query = query[:, LEAD:]
        weights = _exp(key @ query.transpose(0, 2, 1))
        weights *= np.where(_FUTURE, np.float32(0), np.exp(self.distance)[_DISTANCE])
        # dividing what is read takes fewer steps than dividing the weights
        scale = 1 / (weights.transpose(0, 2, 1) @ np.ones((WINDOW, 1), np.float32))
        read = weights.transpose(0, 2, 1) @ value
        read *= scale
        return seen, query, key, value, weights, scale, read, np.tanh(own[:, LEAD:] + read)

    def _by_class(self, states: np.ndarray, y: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, ...]:
        """The places that count, ordered by the class of what follows: the places, these symbols,
        their classes, and the states as columns that end with 1."""
        at = np.flatnonzero(counted)
        of = self.of[y.ravel()[at]]
        order = np.argsort(of, kind="stable")
        at = at[order]
        columns = np.ones((states.shape[2] + 1, len(at)), dtype=np.float32)
        columns[:-1] = states.reshape(-1, states.shape[2]).take(at, axis=0).T
        return at, y.ravel()[at], of[order], columns

    def _classes_of(self, of: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """For each class with several symbols that occurs in the ordered ``of``: its symbols, and
        where it stands there."""
        ends = np.searchsorted(of, np.arange(len(self.classes) + 1))
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.edges) > 1)):
            yield slice(self.edges[c], self.edges[c + 1]), slice(ends[c], ends[c + 1])

    def log_likelihood(self, x: np.ndarray, y: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each symbol that counts, in order."""
        at, y, of, state = self._by_class(self._states(x)[-1], y, counted)
        logs = _log_share(self.classes @ state, of)
        for own, here in self._classes_of(of):
            logs[here] += _log_share(self.symbols[own] @ state[:, here], y[here] - own.start)
        placed = np.zeros(counted.size, dtype=np.float32)
        placed[at] = logs
        return placed[counted.ravel()]

    def copy(self) -> Attention:
        """A model that can take steps of its own."""
        other = object.__new__(Attention)
        other.__dict__ = self.__dict__ | {name: getattr(self, name).copy() for name in self.LEARNED}
        return other

    def parameters(self) -> np.ndarray:
        """All that steps change, in one row; the embeddings come first."""
        return np.concatenate([getattr(self, name).ravel() for name in self.LEARNED])

    def change(self, by: np.ndarray) -> None:
        """Add to all ``parameters``."""
        ends = np.cumsum([getattr(self, name).size for name in self.LEARNED])
        for name, part in zip(self.LEARNED, np.split(by, ends[:-1])):
            getattr(self, name)[...] += part.reshape(getattr(self, name).shape)

    def begin(self) -> None:
        """Before the first of a row of steps."""
        self.squares = {name: np.ones_like(getattr(self, name)) for name in self.LEARNED}

    def _change(self, name: str, rows: slice | np.ndarray, slope: np.ndarray, rate: float) -> None:
        squares = self.squares[name][rows] + slope ** 2
        self.squares[name][rows] = squares
        getattr(self, name)[rows] -= rate * slope / np.sqrt(squares)

    def step(self, x: np.ndarray, y: np.ndarray, counted: np.ndarray, rate: float = 0.2) -> None:
        """One step of Adagrad on the windows."""
        seen, query, key, value, weights, scale, read, states = self._states(x)
        at, y, of, state = self._by_class(states, y, counted)
        error = _error(self.classes @ state, of)
        back = (error.T @ self.classes).T
        self._change("classes", slice(None), error @ state.T, rate)
        for own, here in self._classes_of(of):
            error = _error(self.symbols[own] @ state[:, here], y[here] - own.start)
            back[:, here] += self.symbols[own].T @ error
            self._change("symbols", own, error @ state[:, here].T, rate)
        back *= 1 - state ** 2
        slope = np.zeros_like(states)
        width = slope.shape[2]
        slope.reshape(-1, width)[at] = back[:-1].T
        scaled = slope * scale
        inner = value @ scaled.transpose(0, 2, 1)
        inner -= np.einsum("nts,nts->nt", scaled, read)[:, None]
        inner *= weights
        to_mix = np.empty((*x.shape, 4 * width), dtype=np.float32)
        to_query, to_key, to_value, to_own = np.split(to_mix, 4, axis=2)
        to_query[:, :LEAD] = to_own[:, :LEAD] = 0
        to_query[:, LEAD:], to_own[:, LEAD:] = inner.transpose(0, 2, 1) @ key, slope
        to_key[...], to_value[...] = inner @ query, weights @ scaled
        to_seen = _times(to_mix, self.mix.T)
        self._change("mix", slice(None), (_pieces(seen).transpose(0, 2, 1) @ _pieces(to_mix)).sum(axis=0), rate)
        self._change("distance", slice(None), np.bincount(
            _DISTANCE.ravel(), inner.sum(axis=0).ravel(), WINDOW).astype(np.float32), rate)
        order = np.argsort(x, axis=None)
        symbols = x.ravel()[order]
        first = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._change("embedding", symbols[first], np.add.reduceat(to_seen.reshape(-1, width).take(order, axis=0), first), rate)
