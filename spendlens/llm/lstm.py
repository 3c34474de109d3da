"""A small bidirectional LSTM that labels the items of sequences, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def start(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Random weights for both directions and the output."""
    w: Weights = {"out": rng.normal(0, 0.1, (2 * hidden, 1)), "bias": np.zeros(1)}
    for way in ("f", "b"):
        w[f"x{way}"] = rng.normal(0, inputs ** -0.5, (inputs, 4 * hidden))
        w[f"h{way}"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
        w[f"c{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return {k: v.astype(np.float32) for k, v in w.items()}


def _run(w: Weights, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states in one direction; x is (time, rows, inputs), and padding leaves the state as it is."""
    n = w[f"h{way}"].shape[0]
    h = c = np.zeros((x.shape[1], n), np.float32)
    into, states, steps = x @ w[f"x{way}"] + w[f"c{way}"], np.zeros((*x.shape[:2], n), np.float32), []
    for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
        z = into[t] + h @ w[f"h{way}"]
        gate, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
        i, f, o = gate[:, :n], gate[:, n:2 * n], gate[:, 2 * n:]
        cell = np.where(mask[t], f * c + i * new, c)
        tanh = np.tanh(cell)
        steps.append((t, h, c, i, f, o, new, tanh))
        h, c = np.where(mask[t], o * tanh, h), cell
        states[t] = h
    return states, steps


def predict(w: Weights, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """The log-odds of label 1 for each item; x is (time, rows, inputs), mask (time, rows, 1)."""
    both = np.concatenate([_run(w, way, x, mask)[0] for way in ("f", "b")], axis=2)
    return (both @ w["out"] + w["bias"])[..., 0]


def gradients(w: Weights, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> Weights:
    """Gradients of the mean log loss over all real items."""
    runs = {way: _run(w, way, x, mask) for way in ("f", "b")}
    both = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
    error = (_sigmoid(both @ w["out"] + w["bias"]) - y[..., None]) * mask / mask.sum()
    g = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1))}
    n = w["hf"].shape[0]
    for k, way in enumerate(("f", "b")):
        from_out = error * w["out"][k * n:(k + 1) * n, 0]
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        dz_all, g[f"h{way}"] = np.zeros((*x.shape[:2], 4 * n), np.float32), np.zeros_like(w[f"h{way}"])
        for t, h, c, i, f, o, new, tanh in reversed(runs[way][1]):
            dh = dh + from_out[t]
            real = mask[t]
            d_cell = np.where(real, dc + dh * o * (1 - tanh ** 2), dc)
            dz = np.concatenate([d_cell * new * i * (1 - i), d_cell * c * f * (1 - f), dh * tanh * o * (1 - o),
                                 d_cell * i * (1 - new ** 2)], axis=1) * real
            dz_all[t] = dz
            g[f"h{way}"] += h.T @ dz
            dh, dc = np.where(real, dz @ w[f"h{way}"].T, dh), np.where(real, d_cell * f, d_cell)
        g[f"x{way}"] = np.tensordot(x, dz_all, ((0, 1), (0, 1)))
        g[f"c{way}"] = dz_all.sum(axis=(0, 1))
    return g


def pad(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of vectors side by side, and which places are real."""
    x = np.zeros((max(map(len, items)), len(items), items[0].shape[1]), np.float32)
    mask = np.zeros((*x.shape[:2], 1), bool)
    for i, item in enumerate(items):
        x[:len(item), i], mask[:len(item), i] = item, True
    return x, mask


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 16, epochs: int = 12, rows: int = 32,
        rate: float = 0.01, seed: int = 0) -> Weights:
    """Train on labelled sequences with Adam."""
    rng = np.random.default_rng(seed)
    w = start(sequences[0].shape[1], hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(sequences))
        for at in range(0, len(order), rows):
            some = order[at:at + rows]
            x, mask = pad([sequences[i] for i in some])
            y = pad([labels[i][:, None] for i in some])[0][..., 0]
            step += 1
            now = rate * (1 - epoch / epochs)
            for k, g in gradients(w, x, mask, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = w[k] - now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}
