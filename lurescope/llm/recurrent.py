"""A small gated recurrent network over word ids with a class-factored output, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Steps between two updates; gradients don't reach further back, the state does.
WINDOW = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) + np.float32(0.5) * np.tanh(np.float32(0.5) * x)


def _softmax(x: np.ndarray) -> np.ndarray:
    """States are within -1 and 1, so sums stay far from overflow; the bound only guards against odd weights."""
    np.minimum(x, np.float32(60), out=x)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[-1], 1), np.float32)
    return x


class GatedModel:
    """Predicts the next word's class and then the word within its class.

    Words have ids from 0 to ``classes * size - 1``, ``size`` to a class.  The
    id after them stands for all other words; its class has no second step.
    """

    def __init__(self, classes: int, size: int, hidden: int = 16, inner: int = 12, weights: np.ndarray | None = None):
        self.classes, self.size, self.hidden = classes, size, hidden
        shapes = {"words": (classes * size + 2, inner), "inputs": (inner + 1, 3 * hidden), "states": (hidden, 3 * hidden),
                  "class_out": (hidden + 1, classes + 1), "word_out": (classes, hidden + 1, size)}
        total = sum(int(np.prod(s)) for s in shapes.values())
        if weights is None:
            weights = np.random.default_rng(5).normal(0, 0.1, total)
        self.weights, at = weights.astype(np.float32), 0
        self.slope = np.zeros_like(self.weights)
        for name, shape in shapes.items():
            end = at + int(np.prod(shape))
            setattr(self, name, self.weights[at:end].reshape(shape))
            setattr(self, f"{name}_slope", self.slope[at:end].reshape(shape))
            at = end

    @property
    def other(self) -> int:
        return self.classes * self.size

    def run(self, previous: np.ndarray, state: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each of the ``previous`` words (steps x texts); ``fresh`` marks steps that begin a text."""
        h, steps, states = self.hidden, [], np.empty((*previous.shape, self.hidden), np.float32)
        taken = self.words[previous]
        inputs = taken @ self.inputs[:-1] + self.inputs[-1]
        for t in range(len(previous)):
            state = np.where(fresh[t][:, None], np.float32(0), state)
            turned = state @ self.states
            gates = _sigmoid(inputs[t][:, : 2 * h] + turned[:, : 2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(inputs[t][:, 2 * h:] + reset * turned[:, 2 * h:])
            steps.append((state, keep, reset, new, turned[:, 2 * h:]))
            state = states[t] = new + keep * (state - new)
        return states, [taken, *steps]

    def predict(self, states: np.ndarray, target: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probabilities of the target ids, and with ``learn`` the slope of their sum in the states."""
        wide = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
        group = target // self.size
        chance = _softmax(wide @ self.class_out)
        rows = np.arange(len(target))
        found = np.log(chance[rows, group] + 1e-30)
        back = None
        if learn:
            np.negative(chance, out=chance)
            chance[rows, group] += 1
            self.class_out_slope += wide.T @ chance
            back = chance @ self.class_out.T
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.classes + 1))
        for k in range(self.classes):
            own = order[cuts[k]: cuts[k + 1]]
            if len(own):
                within = _softmax(wide[own] @ self.word_out[k])
                word, line = target[own] % self.size, np.arange(len(own))
                found[own] += np.log(within[line, word] + 1e-30)
                if learn:
                    np.negative(within, out=within)
                    within[line, word] += 1
                    self.word_out_slope[k] += wide[own].T @ within
                    back[own] += within @ self.word_out[k].T
        return found, back[:, :-1] if learn else None

    def learn_back(self, previous: np.ndarray, fresh: np.ndarray, tape: list, slope: np.ndarray) -> None:
        """Carry the slope in the states back through the steps and add it to all weights' slopes."""
        h, (taken, *steps) = self.hidden, tape
        carried = np.zeros(slope.shape[1:], np.float32)
        inputs = np.empty((*previous.shape, 3 * h), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state, keep, reset, new, turned = steps[t]
            total = slope[t] + carried
            d_new = total * (1 - keep) * (1 - new * new)
            d_keep = total * (state - new) * keep * (1 - keep)
            d_reset = d_new * turned * reset * (1 - reset)
            inputs[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            through = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            self.states_slope += state.T @ through
            carried = np.where(fresh[t][:, None], np.float32(0), total * keep + through @ self.states.T)
        flat = inputs.reshape(-1, 3 * h)
        self.inputs_slope[:-1] += taken.reshape(-1, taken.shape[-1]).T @ flat
        self.inputs_slope[-1] += flat.sum(axis=0)
        words, order = previous.ravel(), np.argsort(previous.ravel(), kind="stable")
        starts = np.flatnonzero(np.diff(words[order], prepend=-1))
        self.words_slope[words[order][starts]] += np.add.reduceat((flat @ self.inputs[:-1].T)[order], starts)


def _lanes(bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Deal texts into ``n`` lanes of like length, each in random order; the longest lane comes first."""
    import heapq

    sizes, lanes = np.diff(bounds), [[] for _ in range(n)]
    heap = [(0, k) for k in range(n)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        length, k = heap[0]
        lanes[k].append(i)
        heapq.heapreplace(heap, (length + int(sizes[i]), k))
    random = np.random.default_rng(3)
    return [random.permutation(lanes[k]) for length, k in sorted(heap, reverse=True) if lanes[k]]


def windows(ids: np.ndarray, bounds: np.ndarray, start: int, n_lanes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(place, previous, fresh, used)`` of each window of steps over texts side by side.

    A lane reads its texts one after the other.  ``place`` has each step's
    position in ``ids``; ``previous`` the id before it, or ``start`` where a text begins.
    """
    lanes = _lanes(bounds, n_lanes)
    streams = [np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in lane]) for lane in lanes]
    lengths = np.array([len(s) for s in streams])
    begins, joined = np.append(0, np.cumsum(lengths)[:-1]), np.concatenate(streams)
    first = np.zeros(len(ids) + 1, bool)
    first[bounds[:-1]] = True
    before = np.where(first[:-1], start, np.append(start, ids[:-1]))
    for t in range(0, int(lengths.max()), WINDOW):
        n = int(np.searchsorted(-lengths, -t))
        step = t + np.arange(WINDOW)[:, None]
        used = step < lengths[:n]
        place = joined[np.minimum(begins[:n] + step, len(joined) - 1)]
        yield place, np.where(used, before[place], start), first[place] & used, used


def train(model: GatedModel, ids: np.ndarray, bounds: np.ndarray, moments: dict, n_lanes: int = 256, rate: float = 0.03) -> None:
    """One pass of truncated backpropagation with Adam; ``moments`` keeps its averages between calls.

    The constant beside the slope's size keeps rare words, whose slopes are small and seldom, from moving at the full rate.
    """
    mean, square = (moments.setdefault(k, np.zeros_like(model.weights)) for k in ("mean", "square"))
    state = np.zeros((n_lanes, model.hidden), np.float32)
    for place, previous, fresh, used in windows(ids, bounds, model.other + 1, n_lanes):
        states, tape = model.run(previous, state[: used.shape[1]], fresh)
        state = states[-1]
        model.slope[:] = 0
        slope = np.zeros_like(states)
        slope[used] = model.predict(states[used], ids[place[used]], learn=True)[1]
        model.learn_back(previous, fresh, tape, slope)
        model.slope /= used.sum()
        # The last steps have only the longest lanes' texts and count for less.
        pace = np.float32(rate * used.sum() / (WINDOW * n_lanes))
        moments["steps"] = n = moments.get("steps", 0) + 1
        mean += 0.1 * (model.slope - mean)
        square += 0.01 * (model.slope**2 - square)
        model.weights += pace / np.float32(1 - 0.9**n) * mean / (np.sqrt(square / np.float32(1 - 0.99**n)) + np.float32(1e-3))


def log_probabilities(model: GatedModel, ids: np.ndarray, bounds: np.ndarray, n_lanes: int = 512) -> np.ndarray:
    """The natural log probability of every id given all words before it in its text."""
    found, state = np.zeros(len(ids), np.float32), np.zeros((n_lanes, model.hidden), np.float32)
    for place, previous, fresh, used in windows(ids, bounds, model.other + 1, n_lanes):
        states, _ = model.run(previous, state[: used.shape[1]], fresh)
        state = states[-1]
        found[place[used]] = model.predict(states[used], ids[place[used]])[0]
    return found
