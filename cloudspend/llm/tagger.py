"""A character tagger in numpy: a bidirectional LSTM whose tag scores feed a CRF.

Codes and tags are integer arrays of shape (time, batch). Gradients are written out, so
training needs nothing but numpy.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks carry this module's classes along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Tags for every character: two LSTM directions, a linear layer and CRF transitions.

    The directions run side by side: index 0 of their weights reads ahead, index 1 back.
    The input weights hold the gate inputs of each character code.
    """

    def __init__(self, codes: int, tags: int, hidden: int = 32, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda size, *shape: rng.normal(0, size, shape).astype(np.float32)
        self.weights = {
            "input": draw(0.3, 2, codes, 4 * hidden),
            "state": draw(hidden**-0.5, 2, hidden, 4 * hidden),
            "scores": draw(0.1, 2 * hidden, tags),
            "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }
        self.weights["input"][:, :, hidden : 2 * hidden] += 1  # keep the cell at first

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Hidden states (time, batch, both directions), and what `_gradients` needs of each step."""
        hidden = self.weights["state"].shape[1]
        state = cell = np.zeros((2, codes.shape[1], hidden), np.float32)
        states, steps = [], []
        for ahead, back in zip(codes, codes[::-1]):
            gates = np.stack([self.weights["input"][0][ahead], self.weights["input"][1][back]]) + state @ self.weights["state"]
            opened = _sigmoid(gates[..., : 3 * hidden])
            add, keep, show = np.split(opened, 3, axis=2)
            new = np.tanh(gates[..., 3 * hidden :])
            before, cell = cell, keep * cell + add * new
            shown = np.tanh(cell)
            steps.append((state, before, opened, new, shown))
            state = show * shown
            states.append(state)
        both = np.stack(states)
        return np.concatenate([both[:, 0], both[::-1, 1]], axis=2), steps

    def _gradients(self, codes: np.ndarray, steps: list[tuple[np.ndarray, ...]], outer: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the LSTM weights from those of the hidden states."""
        hidden = self.weights["state"].shape[1]
        outer = np.stack([outer[:, :, :hidden], outer[::-1, :, hidden:]], axis=1)
        turned = self.weights["state"].transpose(0, 2, 1)
        d_state = d_cell = np.zeros(outer.shape[1:], np.float32)
        inputs = []
        for (_, before, opened, new, shown), d_outer in zip(steps[::-1], outer[::-1]):
            add, keep, show = np.split(opened, 3, axis=2)
            d_state = d_state + d_outer
            d_cell = d_cell + d_state * show * (1 - shown**2)
            d_opened = np.concatenate([d_cell * new, d_cell * before, d_state * shown], axis=2) * opened * (1 - opened)
            inputs.append(np.concatenate([d_opened, d_cell * add * (1 - new**2)], axis=2))
            d_cell = d_cell * keep
            d_state = inputs[-1] @ turned
        d_gates = np.concatenate(inputs[::-1], axis=1)
        one = np.eye(self.weights["input"].shape[1], dtype=np.float32)
        seen = np.stack([one[codes.ravel()], one[codes[::-1].ravel()]])
        states = np.concatenate([step[0] for step in steps], axis=1)
        return {"input": seen.transpose(0, 2, 1) @ d_gates, "state": states.transpose(0, 2, 1) @ d_gates}

    def _beliefs(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How probable each tag is given the scores up to a place, the ratio by which the
        later scores change that, and the log sum over all tag paths."""
        moves = np.exp(self.weights["moves"])
        top = scores.max(axis=2, keepdims=True)
        likely = np.exp(scores - top)
        before, sizes = [likely[0]], []
        for row in [*likely[1:], None]:
            sizes.append(before[-1].sum(axis=1, keepdims=True))
            before[-1] = before[-1] / sizes[-1]
            if row is not None:
                before.append(before[-1] @ moves * row)
        after = [np.ones_like(scores[0])]
        for row, size in zip(likely[:0:-1], sizes[:0:-1]):
            after.append(row * after[-1] @ moves.T / size)
        total = (np.log(np.stack(sizes)) + top).sum(axis=(0, 2))
        return np.stack(before), np.stack(after[::-1]), total

    def learn(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss of the true tags per character, and the gradients of the weights."""
        states, steps = self._run(codes)
        scores = states @ self.weights["scores"] + self.weights["bias"]
        before, after, total = self._beliefs(scores)
        moves, n = self.weights["moves"], tags.size
        true = np.eye(len(moves), dtype=np.float32)[tags]
        path = (scores * true).sum() + moves[tags[:-1], tags[1:]].sum()
        d_scores = (before * after - true) / n
        # A pair of tags is as probable as the first, times the move, times what follows.
        reached = before[:-1] @ np.exp(moves)
        later = before[1:] * after[1:] / np.maximum(reached, 1e-30)
        d_moves = np.exp(moves) * np.tensordot(before[:-1], later, ((0, 1), (0, 1)))
        np.add.at(d_moves, (tags[:-1], tags[1:]), -1)
        top = {"scores": np.tensordot(states, d_scores, ((0, 1), (0, 1))), "bias": d_scores.sum(axis=(0, 1)), "moves": d_moves / n}
        return float(total.sum() - path) / n, self._gradients(codes, steps, d_scores @ self.weights["scores"].T) | top

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag path of each column, and how probable each of its tags is."""
        scores = self._run(codes)[0] @ self.weights["scores"] + self.weights["bias"]
        before, after, _ = self._beliefs(scores)
        best, came = scores[0], []
        for row in scores[1:]:
            ways = best[:, :, None] + self.weights["moves"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + row
        tags, column = [best.argmax(axis=1)], np.arange(codes.shape[1])
        for source in came[::-1]:
            tags.append(source[column, tags[-1]])
        path = np.stack(tags[::-1])
        return path, np.take_along_axis(before * after, path[:, :, None], 2)[:, :, 0]


def train(tagger: Tagger, batches: list[tuple[np.ndarray, np.ndarray]], rate: float = 0.01) -> list[float]:
    """Adam over the batches, with a rate that falls to zero; returns the losses."""
    moments = {name: [np.zeros_like(weight), np.zeros_like(weight)] for name, weight in tagger.weights.items()}
    losses = []
    for step, (codes, tags) in enumerate(batches, 1):
        loss, gradients = tagger.learn(codes, tags)
        losses.append(loss)
        length = np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients.values()))
        for name, (first, second) in moments.items():
            gradient = gradients[name] / max(1.0, length)
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            size = np.sqrt(second / (1 - 0.99**step)) + 1e-8
            tagger.weights[name] -= rate * (1 - step / (len(batches) + 1)) * first / (1 - 0.9**step) / size
    return losses
