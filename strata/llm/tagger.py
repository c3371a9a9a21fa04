"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN, SYMBOLS = 24, 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def symbols(texts: list[str], width: int) -> np.ndarray:
    """Character codes, padded with 0; all beyond ASCII share one."""
    codes = np.zeros((len(texts), width), np.int64)
    for row, text in zip(codes, texts):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        row[: len(points)] = np.where(points < SYMBOLS, points, 1)
    return codes


def _forward(codes: np.ndarray, table: np.ndarray, turn: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """Hidden states over time of one direction and, when learning, what its gradient needs."""
    count, width = codes.shape
    h, c, steps = np.zeros((count, HIDDEN)), np.zeros((count, HIDDEN)), []
    states = np.empty((width, count, HIDDEN))
    for t in range(width):
        raw = table[codes[:, t]] + h @ turn
        gates, new = _sigmoid(raw[:, : 3 * HIDDEN]), np.tanh(raw[:, 3 * HIDDEN :])
        write, keep, show = np.split(gates, 3, axis=1)
        before, c = c, keep * c + write * new
        bent = np.tanh(c)
        if learning:
            steps.append((h, before, write, keep, show, new, bent))
        h = states[t] = show * bent
    return states, steps


def _backward(codes: np.ndarray, turn: np.ndarray, steps: list, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the table and of the recurrent weights."""
    recurrent, reached = np.zeros_like(turn), np.empty((len(steps), len(codes), 4 * HIDDEN))
    dh = dc = np.zeros_like(pull[0])
    for t in reversed(range(len(steps))):
        h, before, write, keep, show, new, bent = steps[t]
        dh = dh + pull[t]
        dc = dc + dh * show * (1 - bent**2)
        raw = np.concatenate(
            (dc * new * write * (1 - write), dc * before * keep * (1 - keep), dh * bent * show * (1 - show), dc * write * (1 - new**2)),
            axis=1,
        )
        reached[t] = raw
        recurrent += h.T @ raw
        dh, dc = raw @ turn.T, dc * keep
    seen = codes.T.ravel() == np.arange(SYMBOLS)[:, None]
    return seen.astype(float) @ reached.reshape(-1, 4 * HIDDEN), recurrent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Parameters: gate inputs per character and recurrent weights of both directions, tag scores, transitions."""

    ahead: np.ndarray
    ahead_turn: np.ndarray
    back: np.ndarray
    back_turn: np.ndarray
    tags: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, tags: int, seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        size = lambda *shape: rng.normal(0, 0.2, shape)
        return cls(
            size(SYMBOLS, 4 * HIDDEN), size(HIDDEN, 4 * HIDDEN), size(SYMBOLS, 4 * HIDDEN), size(HIDDEN, 4 * HIDDEN),
            size(2 * HIDDEN + 1, tags), np.zeros((tags, tags)),
        )

    def _scores(self, codes: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, first = _forward(codes, self.ahead, self.ahead_turn, learning)
        back, second = _forward(codes[:, ::-1], self.back, self.back_turn, learning)
        states = np.concatenate((ahead, back[::-1], np.ones((*ahead.shape[:2], 1))), axis=2)
        return states @ self.tags, states, first, second

    def loss(self, codes: np.ndarray, wanted: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log likelihood of the wanted tags, and its gradients in the order of the fields."""
        scores, states, first, second = self._scores(codes, learning=True)
        width, count, _ = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, width):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + self.moves, 1)
        for t in reversed(range(width - 1)):
            back[t] = _log_sum(self.moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        pull = np.exp(ahead + back - total[:, None])
        rows, moves = np.arange(count), np.zeros_like(self.moves)
        reached = 0.0
        for t in range(width):
            reached += scores[t][rows, wanted[:, t]].sum()
            pull[t][rows, wanted[:, t]] -= 1
            if t:
                pairs = ahead[t - 1][:, :, None] + self.moves + (scores[t] + back[t])[:, None, :] - total[:, None, None]
                moves += np.exp(pairs).sum(axis=0)
                np.add.at(moves, (wanted[:, t - 1], wanted[:, t]), -1)
                reached += self.moves[wanted[:, t - 1], wanted[:, t]].sum()
        deep = pull @ self.tags.T
        ahead_table, ahead_turn = _backward(codes, self.ahead_turn, first, deep[:, :, :HIDDEN])
        back_table, back_turn = _backward(codes[:, ::-1], self.back_turn, second, deep[::-1, :, HIDDEN : 2 * HIDDEN])
        tags = np.einsum("tni,tnk->ik", states, pull)
        slopes = [ahead_table, ahead_turn, back_table, back_turn, tags, moves]
        return float(total.sum() - reached) / count, [s / count for s in slopes]

    def decode(self, texts: list[str], width: int, batch: int = 256) -> np.ndarray:
        """The likeliest tags of each text's characters, one row of ``width`` for each text."""
        out = np.zeros((len(texts), width), np.int64)
        for at in range(0, len(texts), batch):
            scores = self._scores(symbols(texts[at : at + batch], width))[0]
            best, came = scores[0], []
            for now in scores[1:]:
                ways = best[:, :, None] + self.moves
                came.append(ways.argmax(axis=1))
                best = now + ways.max(axis=1)
            tag = best.argmax(axis=1)
            rows = np.arange(len(tag))
            out[at : at + batch, -1] = tag
            for t in range(width - 2, -1, -1):
                tag = came[t][rows, tag]
                out[at : at + batch, t] = tag
        return out


def train(examples: list[tuple[str, np.ndarray]], width: int, tags: int, epochs: int = 8, batch: int = 32) -> Tagger:
    """Fit a tagger on texts of at most ``width`` characters and the tag of each character."""
    tagger = Tagger.new(tags)
    codes = symbols([t for t, _ in examples], width)
    wanted = np.zeros((len(examples), width), np.int64)
    for row, (_, marks) in zip(wanted, examples):
        row[: len(marks)] = marks
    fields = list(vars(tagger).values())
    mean, square = [np.zeros_like(f) for f in fields], [np.zeros_like(f) for f in fields]
    rng, step = np.random.default_rng(0), 0
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            _, slopes = tagger.loss(codes[chosen], wanted[chosen])
            for field, slope, m, s in zip(fields, slopes, mean, square):
                slope = np.clip(slope, -5, 5)
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                field -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return tagger
