"""A linear-chain conditional random field over word shapes, in numpy.

A word's score for each label depends on its own shape and on those of the
words beside it; a second table scores each pair of neighbouring labels.
Lines are decoded together, many at a time, with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np

from finsheets.llm.labelled_contacts import SENTENCES

OUTSIDE = "outside"
EPOCHS, STEP, DECAY = 300, 0.2, 0.002
#: Words that are scored in one go: lines times the length of the longest.
BATCH_CELLS = 1 << 17
CACHED_SHAPES = 500_000
_MARK = re.compile(r"\[(\w+) ([^\]]*)\]")
_WORD = re.compile(r"[^ ]+")
#: Long runs in which digits and letters are mixed, as keys have them.
_KEY = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")


def shape(word: str) -> str:
    """Digits become 9, letters x or X, runs of letters one letter; words that spell out marks stay, keys are one shape."""
    if len(word) >= 16 and _KEY.fullmatch(word.strip("()\"'`.,:;!?#*$%&")):
        return "key"
    bare = word.strip("().,:;!?").lower()
    if bare in ("at", "dot", "com", "org", "net"):
        return bare
    letters = re.sub("[^\\W\\d_]+", lambda m: "X" if m[0][0].isupper() else "x", word)
    return re.sub("[0-9]", "9", letters).rstrip(".,;:!?")[:16]


def labelled_sentence(line: str, labels: list[str]) -> tuple[list[str], list[int]]:
    """The words of a marked sentence and the number of each one's label."""
    words, tags, at = [], [], 0
    for match in [*_MARK.finditer(line), None]:
        for text, tag in ((line[at:match.start() if match else None], 0),
                          (match[2] if match else "", labels.index(match[1]) if match else 0)):
            words += text.split()
            tags += [tag] * len(text.split())
        at = match.end() if match else at
    return words, tags


class ShapeModel:
    def __init__(self, shapes: dict[str, int], labels: list[str]):
        self.shapes, self.labels = shapes, labels
        #: Scores by the shape of the word before, of the word itself and of the word after; number 0 is any other shape.
        self.near = np.zeros((3, len(shapes) + 2, len(labels)), np.float32)
        self.follow = np.zeros((len(labels), len(labels)), np.float32)

    def numbers(self, lines: list[list[str]]) -> np.ndarray:
        """The shape of each word, one line a row, framed by the number that stands for no word."""
        end = len(self.shapes) + 1
        rows = np.full((len(lines), max(map(len, lines)) + 2), end, np.int32)
        for row, words in zip(rows, lines):
            row[1:len(words) + 1] = [_number(self, word) for word in words]
        return rows

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self.near[0][rows[:, :-2]] + self.near[1][rows[:, 1:-1]] + self.near[2][rows[:, 2:]]

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest labels of every row (Viterbi)."""
        scores = self.scores(rows)
        best, came_from = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.follow
            came_from[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        path = np.zeros(scores.shape[:2], np.int8)
        path[:, -1] = best.argmax(axis=1)
        every = np.arange(len(rows))
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = came_from[every, t, path[:, t]]
        return path

    def spans(self, texts: list[str]) -> dict[int, list[tuple[str, int, int]]]:
        """The labelled spans of each text that has any: kind, start and end in characters."""
        lines = []
        for i, text in enumerate(texts):
            start = 0
            for line in text.split("\n"):
                if words := [w for w in line.split(" ") if w]:
                    lines.append((len(words), i, start, line, words))
                start += len(line) + 1
        lines.sort(key=lambda x: x[0])
        found: dict[int, list] = {}
        at = 0
        while at < len(lines):
            # Lines come by length, so a batch has about as many cells as words.
            n = max(1, BATCH_CELLS // lines[min(at + BATCH_CELLS // lines[at][0], len(lines) - 1)][0])
            part = lines[at:at + n]
            labels = self.decode(self.numbers([words for *_, words in part]))
            for row in np.flatnonzero(labels.any(axis=1)):
                length, i, start, line, _ = part[row]
                self._add(found.setdefault(i, []), labels[row, :length], start, line)
            at += n
        return {i: sorted(spans, key=lambda s: s[1]) for i, spans in found.items() if spans}

    def _add(self, spans: list, labels: np.ndarray, start: int, line: str) -> None:
        words = [match.span() for match in _WORD.finditer(line)]
        first = 0
        for i in range(1, len(labels) + 1):
            if i == len(labels) or labels[i] != labels[first]:
                if labels[first]:
                    end = words[first][0] + len(line[words[first][0]:words[i - 1][1]].rstrip(".,;:!?"))
                    spans.append((self.labels[labels[first]], start + words[first][0], start + end))
                first = i


_known: dict[str, str] = {}


def _number(model: ShapeModel, word: str) -> int:
    """The number of the word's shape; shapes are kept by word, as most words recur."""
    if word not in _known:
        if len(_known) >= CACHED_SHAPES:
            _known.clear()
        _known[word] = shape(word)
    return model.shapes.get(_known[word], 0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@lru_cache(maxsize=4)
def train(sentences: str = SENTENCES) -> ShapeModel:
    """Fits the field to marked sentences by gradient ascent on their likelihood."""
    lines = [line for line in sentences.splitlines() if line.strip()]
    labels = [OUTSIDE, *sorted({match[1] for match in _MARK.finditer(sentences)})]
    data = [labelled_sentence(line, labels) for line in lines]
    seen = Counter(shape(word) for words, _ in data for word in words)
    # Shapes seen once stand for all that were never seen.
    shapes = {s: i + 1 for i, s in enumerate(sorted(s for s, n in seen.items() if n > 1))}
    model = ShapeModel(shapes, labels)
    rows = [(model.numbers([words]), np.array(tags)) for words, tags in data]
    power = [np.zeros_like(model.near), np.zeros_like(model.follow)]
    for _ in range(EPOCHS):
        near, follow = -DECAY * model.near, -DECAY * model.follow
        for shapes_of, tags in rows:
            scores, n = model.scores(shapes_of)[0], len(tags)
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for t in range(1, n):
                ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, None] + model.follow, 0)
                behind[n - 1 - t] = _log_sum(model.follow + (scores[n - t] + behind[n - t])[None], 1)
            total = _log_sum(ahead[-1], 0)
            expected = np.exp(ahead + behind - total)
            missing = np.eye(len(labels))[tags] - expected
            for k in range(3):
                np.add.at(near[k], shapes_of[0, k:k + n], missing)
            pairs = np.exp(ahead[:-1, :, None] + model.follow + (scores[1:] + behind[1:])[:, None] - total)
            np.add.at(follow, (tags[:-1], tags[1:]), 1.0)
            follow -= pairs.sum(axis=0)
        for weights, gradient, seen in ((model.near, near, power[0]), (model.follow, follow, power[1])):
            seen += gradient ** 2
            weights += STEP * gradient / np.sqrt(seen + 1e-8)
    return model
