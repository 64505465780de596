"""Character tagger: a bidirectional LSTM under a linear-chain CRF, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Character codes: 0 pads, then the visible ASCII characters, white space,
# other letters, anything else.
CODES = 99


def character_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    codes = np.where(points >= 0xC0, 97, 98)
    codes[points <= 0x20] = 96
    visible = (points > 0x20) & (points < 0x7F)
    codes[visible] = points[visible] - 0x20
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Tagger:
    """Weights. ``inputs`` has the gate inputs per direction and character code,
    gates in the order input, forget, output, candidate."""

    inputs: np.ndarray       # (2, CODES, 4 * units)
    recurrent: np.ndarray    # (2, units, 4 * units)
    output: np.ndarray       # (2 * units, tags)
    bias: np.ndarray         # (tags,)
    transitions: np.ndarray  # (tags, tags), from and to

    def _states(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (direction, time, rows, units) and what the backward
        pass needs. Both directions run side by side, the second from the end."""
        (steps, rows), units = codes.shape, self.recurrent.shape[1]
        entries = np.stack([self.inputs[0][codes], self.inputs[1][codes[::-1]]])
        hidden, cell = np.zeros((2, 2, rows, units), np.float32)
        states, kept = np.empty((2, steps, rows, units), np.float32), []
        for t in range(steps):
            gates = entries[:, t] + hidden @ self.recurrent
            gates[..., :3 * units] = _sigmoid(gates[..., :3 * units])
            gates[..., 3 * units:] = np.tanh(gates[..., 3 * units:])
            entering, forget, leaving, candidate = np.split(gates, 4, axis=2)
            before = cell
            cell = forget * cell + entering * candidate
            squashed = np.tanh(cell)
            hidden = states[:, t] = leaving * squashed
            kept.append((gates, before, squashed))
        return states, kept

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (time, rows, tags) for windows given as (time, rows)."""
        return _joined(self._states(codes)[0]) @ self.output + self.bias


def _joined(states: np.ndarray) -> np.ndarray:
    """States of both directions, (time, rows, 2 * units), in the order of time."""
    return np.concatenate([states[0], states[1, ::-1]], axis=2)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_slopes(scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood by tag scores and by transitions."""
    steps, rows, count = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + transitions, 1)
    for t in reversed(range(steps - 1)):
        behind[t] = _log_sum((behind[t + 1] + scores[t + 1])[:, None, :] + transitions, 2)
    whole = _log_sum(ahead[-1], 1)[:, None]
    by_score = np.exp(ahead + behind - whole)
    pairs = np.exp(ahead[:-1, :, :, None] + transitions + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, :, None])
    by_transition = pairs.sum(axis=(0, 1))
    np.subtract.at(by_transition, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    by_score[np.arange(steps)[:, None], np.arange(rows), tags] -= 1
    return by_score, by_transition


def _slopes(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Slopes of the loss by each weight array, in the order of the fields."""
    units = model.recurrent.shape[1]
    states, kept = model._states(codes)
    joined = _joined(states)
    by_score, by_transition = _crf_slopes(joined @ model.output + model.bias, tags, model.transitions)
    by_output = np.einsum("tru,trk->uk", joined, by_score)
    by_state = by_score @ model.output.T
    by_state = np.stack([by_state[..., :units], by_state[::-1, :, units:]])
    changes = np.empty((2, *codes.shape, 4 * units), np.float32)
    backward = np.ascontiguousarray(model.recurrent.transpose(0, 2, 1))
    hidden = cell = 0
    for t in reversed(range(len(codes))):
        gates, before, squashed = kept[t]
        entering, forget, leaving, candidate = np.split(gates, 4, axis=2)
        hidden = hidden + by_state[:, t]
        cell = cell + hidden * leaving * (1 - squashed ** 2)
        change = np.concatenate([cell * candidate * entering * (1 - entering), cell * before * forget * (1 - forget),
                                 hidden * squashed * leaving * (1 - leaving),
                                 cell * entering * (1 - candidate ** 2)], axis=2)
        changes[:, t] = change
        hidden, cell = change @ backward, cell * forget
    by_recurrent = np.stack([before.reshape(-1, units).T @ change.reshape(-1, 4 * units)
                             for before, change in zip(states[:, :-1], changes[:, 1:])])
    seen = np.eye(CODES, dtype=np.float32)
    by_inputs = np.stack([seen[order.ravel()].T @ change.reshape(-1, 4 * units)
                          for order, change in zip((codes, codes[::-1]), changes)])
    return [by_inputs, by_recurrent, by_output, by_score.sum(axis=(0, 1)), by_transition]


def fit_tagger(codes: np.ndarray, tags: np.ndarray, tag_count: int, units: int = 16, steps: int = 600,
               batch: int = 64, rate: float = 0.02, seed: int = 11) -> Tagger:
    """Fit on windows (rows, time) of character codes and their tags: ``steps``
    steps of Adam, each on ``batch`` windows."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
    model = Tagger(draw(2, CODES, 4 * units), draw(2, units, 4 * units), draw(2 * units, tag_count),
                   np.zeros(tag_count, np.float32), np.zeros((tag_count, tag_count), np.float32))
    weights = list(vars(model).values())
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        while len(order) < batch:
            order = np.append(order, random.permutation(len(codes)))
        rows, order = order[:batch], order[batch:]
        pace = rate * (1 - step / (steps + 1))
        for w, m, s, slope in zip(weights, mean, square, _slopes(model, codes[rows].T, tags[rows].T)):
            slope = np.clip(slope / batch, -1, 1)
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model


def best_tags(scores: np.ndarray, begins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best tag path of each text, tag 0 before and after it.

    ``scores`` are (characters, tags) of texts that follow one another and
    ``begins`` marks their first characters. Where tag 0 leads by more than
    transitions can make up for, every best path goes through it; only the
    stretches between such places are searched, side by side.
    """
    tags = np.zeros(len(scores), dtype=np.int64)
    others = scores[:, 1:].max(axis=1)
    open_ = scores[:, 0] - others <= 2 * (transitions.max() - transitions.min())
    starts = np.flatnonzero(open_ & (begins | ~np.append(False, open_[:-1])))
    ends = np.flatnonzero(open_ & np.append(begins[1:] | ~open_[1:], True)) + 1
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, lengths = starts[order], (ends - starts)[order]
    if not len(starts):
        return tags
    total = scores[starts] + transitions[0]
    came = []
    for t in range(1, lengths[0]):
        active = int(np.searchsorted(-lengths, -t))
        paths = total[:active, :, None] + transitions
        came.append(paths.argmax(axis=1))
        total[:active] = paths.max(axis=1) + scores[starts[:active] + t]
    last = (total + transitions[:, 0]).argmax(axis=1)
    tags[starts + lengths - 1] = last
    for t in range(lengths[0] - 1, 0, -1):
        active = came[t - 1].shape[0]
        last[:active] = came[t - 1][np.arange(active), last[:active]]
        tags[starts[:active] + t - 1] = last[:active]
    return tags
