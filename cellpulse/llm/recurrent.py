"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedRecurrent:
    """Scores sequences of input vectors: two gated recurrent passes, attention over all steps, one logit.

    ``inputs`` are shaped (steps, sequences, features) and ``mask`` (steps,
    sequences) is true where a step exists.  Steps that don't exist leave the
    state as it is.
    """

    def __init__(self, features: int, hidden: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden, self.weights = hidden, {"attend": small(2 * hidden), "out": small(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"in_{way}": small(features, 3 * hidden), f"state_{way}": small(hidden, 3 * hidden), f"bias_{way}": np.zeros(3 * hidden, np.float32)}

    def _pass(self, inputs: np.ndarray, mask: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after every step; ``keep`` gets what the gradient needs."""
        n, w = self.hidden, self.weights
        given = inputs @ w[f"in_{way}"] + w[f"bias_{way}"]
        states, state = np.empty((*mask.shape, n), np.float32), np.zeros((mask.shape[1], n), np.float32)
        steps = range(len(mask)) if way == "ahead" else range(len(mask) - 1, -1, -1)
        for t in steps:
            own = state @ w[f"state_{way}"]
            gates = sigmoid(given[t, :, : 2 * n] + own[:, : 2 * n])
            reset, stay = gates[:, :n], gates[:, n:]
            fresh = np.tanh(given[t, :, 2 * n :] + reset * own[:, 2 * n :])
            stay = np.where(mask[t][:, None], stay, np.float32(1))
            if keep is not None:
                keep.append((t, state, own, reset, stay, fresh))
            state = fresh + stay * (state - fresh)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(mask, states @ self.weights["attend"], np.float32(-30))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        return weight, np.einsum("ts,tsh->sh", weight, states)

    def scores(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each sequence."""
        states = np.concatenate([self._pass(inputs, mask, way) for way in ("ahead", "back")], axis=2)
        return sigmoid(self._pool(states, mask)[1] @ self.weights["out"] + self.weights["bias"])

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, n, kept = self.weights, self.hidden, {"ahead": [], "back": []}
        states = np.concatenate([self._pass(inputs, mask, way, kept[way]) for way in kept], axis=2)
        weight, pooled = self._pool(states, mask)
        error = ((sigmoid(pooled @ w["out"] + w["bias"]) - labels) / len(labels)).astype(np.float32)
        grads = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_weight = weight * (np.einsum("tsh,sh->ts", states, to_pooled) - (pooled * to_pooled).sum(1))
        grads["attend"] = np.einsum("ts,tsh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attend"]
        for way, part in (("ahead", to_states[:, :, :n]), ("back", to_states[:, :, n:])):
            to_state = np.zeros_like(part[0])
            to_in, to_matrix, to_bias = (np.zeros_like(w[f"{name}_{way}"]) for name in ("in", "state", "bias"))
            for t, before, own, reset, stay, fresh in reversed(kept[way]):
                to_state = to_state + part[t]
                to_fresh = to_state * (1 - stay) * (1 - fresh * fresh)
                to_stay = to_state * (before - fresh) * stay * (1 - stay)
                to_reset = to_fresh * own[:, 2 * n :] * reset * (1 - reset)
                to_given = np.concatenate([to_reset, to_stay, to_fresh], axis=1)
                to_own = np.concatenate([to_reset, to_stay, to_fresh * reset], axis=1)
                to_in += inputs[t].T @ to_given
                to_bias += to_given.sum(0)
                to_matrix += before.T @ to_own
                to_state = to_state * stay + to_own @ w[f"state_{way}"].T
            grads |= {f"in_{way}": to_in, f"state_{way}": to_matrix, f"bias_{way}": to_bias}
        return grads

    def fit(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches, half of either label; the rate falls to nil."""
        draw = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            part = np.concatenate([draw.choice(rows, batch // 2) for rows in by_label])
            for name, grad in self.gradients(inputs[:, part], mask[:, part], labels[part]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad * grad
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                self.weights[name] -= (rate * (1 - (step - 1) / steps) * change).astype(np.float32)
