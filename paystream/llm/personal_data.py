"""Personal data: exact patterns, and a character-level bidirectional LSTM with CRF transitions for what they miss."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from paystream.llm import crf
from paystream.llm.spans import Span, find_spans, sample_texts, with_added

KINDS = ("email", "ip", "card", "phone")
# an address's part before the @ is found from there backwards; numbers are taken whole. So no text takes
# longer than its length asks for
LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED = re.compile(r"\Wdot\W")
ANCHOR = re.compile(r"[0-9@]|\Wdot\W")  # every kind of personal data here has one of these

WINDOW, STRIDE = 48, 32
MARGIN = (WINDOW - STRIDE) // 2
WINDOWS_AT_ONCE = 1024
HIDDEN = 16
SYMBOLS = 129  # ASCII characters, and one symbol for all others
SAMPLE_ROWS = 1_000  # texts that lend their words to training


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    begin = 0
    for match in DOMAIN.finditer(text):
        before = text[max(begin, text.rfind("@", begin, match.start()) + 1) : match.start()]
        length = len(before) - len(before.rstrip(LOCAL_CHARACTERS))
        if length:
            yield match.start() - length, match.end(), "email"
            begin = match.end()


def rule_spans(text: str) -> list[Span]:
    """Matches of the four patterns that pass their checks, left to right for each."""
    if not ANCHOR.search(text):
        return []
    spans = list(email_spans(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or "0") <= 255 for part in parts):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((*m.span(), "card"))
    return spans + [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), SYMBOLS - 1).astype(np.int64)


@dataclass
class Tagger:
    """Weights: per direction for symbols and for the state before, then for the tags, and tag after tag."""

    weights: list[np.ndarray]

    @staticmethod
    def new(seed: int = 10) -> Tagger:
        rng = np.random.default_rng(seed)
        gates = [rng.normal(0, 0.2, shape) for _ in range(2) for shape in ((SYMBOLS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN))]
        tags = len(KINDS) + 1
        return Tagger([*gates, rng.normal(0, 0.2, (2 * HIDDEN + 1, tags)), np.zeros((tags, tags))])

    def read(self, text: np.ndarray, side: int) -> tuple[np.ndarray, list[tuple]]:
        """States after each symbol (windows x steps x HIDDEN), and what the gradient needs."""
        by_symbol, by_state = self.weights[2 * side : 2 * side + 2]
        state, cell = np.zeros((len(text), HIDDEN)), np.zeros((len(text), HIDDEN))
        states, kept = np.empty((*text.shape, HIDDEN)), []
        for t in range(text.shape[1]):
            gates = by_symbol[text[:, t]] + state @ by_state
            doors = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
            take, keep, show = np.split(doors, 3, axis=1)
            news = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = cell, keep * cell + take * news
            shown = np.tanh(cell)
            kept.append((state, before, take, keep, show, news, shown))
            state = show * shown
            states[:, t] = state
        return states, kept

    def emissions(self, text: np.ndarray) -> np.ndarray:
        return self._emit(self.states(text, 0), self.states(text[:, ::-1], 1))

    def faster(self) -> Tagger:
        """The same weights in single precision, for reading whole texts."""
        return Tagger([weight.astype(np.float32) for weight in self.weights])

    def states(self, text: np.ndarray, side: int) -> np.ndarray:
        """What `read` returns first, without the rest."""
        by_symbol, by_state = self.weights[2 * side : 2 * side + 2]
        state, cell = (np.zeros((len(text), HIDDEN), by_state.dtype) for _ in range(2))
        states = np.empty((text.shape[1], len(text), HIDDEN), by_state.dtype)
        for t in range(text.shape[1]):
            gates = by_symbol[text[:, t]]
            gates += state @ by_state
            doors = gates[:, : 3 * HIDDEN]
            doors *= 0.5  # half a hyperbolic tangent is a logistic curve
            np.tanh(gates, out=gates)
            doors *= 0.5
            doors += 0.5
            take, keep, show, news = (gates[:, i * HIDDEN : (i + 1) * HIDDEN] for i in range(4))
            cell = keep * cell + take * news
            state = show * np.tanh(cell)
            states[t] = state
        return states.transpose(1, 0, 2)

    def _emit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = np.concatenate([left, right[:, ::-1], np.ones((*left.shape[:2], 1), left.dtype)], axis=2)
        return both @ self.weights[4]

    def gradient(self, text: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        runs = [self.read(text, 0), self.read(text[:, ::-1], 1)]
        by_emission, by_pair = crf.gradient(self._emit(runs[0][0], runs[1][0]), labels, self.weights[5])
        both = np.concatenate([runs[0][0], runs[1][0][:, ::-1], np.ones((*text.shape, 1))], axis=2)
        by_both = by_emission @ self.weights[4].T
        found = []
        for side in range(2):
            pull = by_both[..., side * HIDDEN : (side + 1) * HIDDEN]
            found += self._unroll(text[:, ::-1] if side else text, pull[:, ::-1] if side else pull, runs[side][1], side)
        return [*found, np.einsum("nth,ntk->hk", both, by_emission), by_pair]

    def _unroll(self, text: np.ndarray, pull: np.ndarray, kept: list[tuple], side: int) -> list[np.ndarray]:
        by_symbol, by_state = (np.zeros_like(w) for w in self.weights[2 * side : 2 * side + 2])
        on_state, on_cell = np.zeros((len(text), HIDDEN)), np.zeros((len(text), HIDDEN))
        for t in reversed(range(text.shape[1])):
            state, before, take, keep, show, news, shown = kept[t]
            on_state = on_state + pull[:, t]
            on_cell = on_cell + on_state * show * (1 - shown**2)
            gates = np.concatenate([
                on_cell * news * take * (1 - take), on_cell * before * keep * (1 - keep),
                on_state * shown * show * (1 - show), on_cell * take * (1 - news**2),
            ], axis=1)
            np.add.at(by_symbol, text[:, t], gates)
            by_state += state.T @ gates
            on_state, on_cell = gates @ self.weights[2 * side + 1].T, on_cell * keep
        return [by_symbol, by_state]


def labelled_windows(texts: list[str], seed: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Windows of real texts, most with invented personal data put in, and the tag of every character."""
    rng = np.random.default_rng(seed)

    def digit(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def name() -> str:
        return "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(3, 9)))

    def written() -> str:
        return f"{name()}{rng.choice(['.', '', '_'])}{digit(rng.integers(0, 3))}{rng.choice(['@', ' @ ', '(at)@'])}{name()}.{rng.choice(['com', 'example.com', 'org'])}"

    makers = (
        lambda: f"{name()} at {name()} dot {rng.choice(['com', 'org', 'net'])}" if rng.random() < 0.5 else written(),
        lambda: ".".join(str(x) for x in rng.integers(0, 256, 4)),
        lambda: str(rng.choice([" ", "-", ""])).join(digit(4) for _ in range(4)),
        lambda: f"{rng.choice(['+1 ', '', '00 1 '])}({digit(3)}) {digit(3)}-{digit(4)}",
    )
    windows, tags = [], []
    for text in texts:
        for _ in range(3):
            at = rng.integers(0, max(len(text) - WINDOW, 0) + 1)
            window, tag = text[at : at + WINDOW].ljust(WINDOW), np.zeros(WINDOW, np.int64)
            kind = rng.integers(0, len(KINDS) + 2)
            value = makers[kind]() if kind < len(KINDS) else str(rng.choice(["2026-01-31", digit(3), "12:30", digit(6), f"{rng.integers(1 << 60):x}"]))
            value, place = value[: WINDOW - 2], rng.integers(1, max(WINDOW - len(value), 2))
            window = f"{window[: place - 1]} {value} {window[place + len(value) + 1 :]}"[:WINDOW]
            if kind < len(KINDS):
                tag[place : place + len(value)] = kind + 1
            windows.append(symbols(window))
            tags.append(tag)
    return np.stack(windows), np.stack(tags)


def train(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS, epochs: int = 10) -> Tagger:
    """Fit the tagger on about `rows` random texts of the corpus with invented personal data put in."""
    sample = sample_texts(docs, text, rows, 1000)
    windows, tags = labelled_windows((sample or ["."]) * (1 + 300 // max(len(sample), 1)))
    tagger, rng = Tagger.new(), np.random.default_rng(1)
    mean, square = ([np.zeros_like(w) for w in tagger.weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), -(-len(windows) // 128)):
            step += 1
            for i, slope in enumerate(tagger.gradient(windows[batch], tags[batch])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                tagger.weights[i] -= 0.02 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return tagger


def laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in one row, each at a multiple of STRIDE with spaces after it; and where each begins."""
    lengths = np.array([len(text) for text in texts], np.int64)
    first = np.append(0, np.cumsum(-(-(lengths + MARGIN) // STRIDE) * STRIDE))
    row = np.full(first[-1] + 2 * MARGIN, 0x20, np.uint8)
    for text, begin in zip(texts, first + MARGIN):
        row[begin : begin + len(text)] = symbols(text)
    return row, first


def open_characters(row: np.ndarray, tagger: Tagger, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the row that may hold personal data, and their scores, for all runs of these around the sought places.

    A character is surely outside if no transitions can make up for its own
    score. Windows are read from the sought places outwards until such a
    character ends every run, so the runs are those of reading all windows.
    """
    change = tagger.weights[5]
    gain = max((change[:, k] - change[:, 0]).max() + (change[k] - change[0]).max() for k in range(1, len(change)))
    windows = np.lib.stride_tricks.sliding_window_view(row, WINDOW)[::STRIDE] if len(row) >= WINDOW else row[:0].reshape(0, WINDOW)
    read = np.zeros(len(windows), bool)
    places, scores = [np.empty(0, np.int64)], [np.empty((0, len(change)))]
    wanted = np.unique(sought // STRIDE)
    while len(wanted):
        read[wanted] = True
        edges = []
        for some in np.split(wanted, range(WINDOWS_AT_ONCE, len(wanted), WINDOWS_AT_ONCE)):
            found = tagger.emissions(windows[some])[:, MARGIN : MARGIN + STRIDE]
            is_open = found[..., 0] - found[..., 1:].max(axis=2) < gain
            window, step = np.nonzero(is_open)
            places.append(some[window] * STRIDE + step)
            scores.append(found[window, step])
            edges += [some[is_open[:, 0]] - 1, some[is_open[:, -1]] + 1]
        wanted = np.unique(np.concatenate(edges))
        wanted = wanted[(wanted >= 0) & (wanted < len(windows))]
        wanted = wanted[~read[wanted]]
    places, scores = np.concatenate(places), np.concatenate(scores)
    order = np.argsort(places)
    return places[order], scores[order]


def model_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Personal data that the tagger finds in each text.

    Overlapping windows cover the texts from end to end; each character is
    judged by the window that shows most of what surrounds it, and the best
    path is decoded across windows. As a span needs a digit, an @ or a spelled
    "dot", windows that can't be part of one are left unread.
    """
    spans: list[list[Span]] = [[] for _ in texts]
    row, first = laid_out(texts)
    sought = [begin + match.start() for text, begin in zip(texts, first) for match in ANCHOR.finditer(text)]
    places, scores = open_characters(row, tagger, np.array(sought, np.int64))
    owner, change = np.searchsorted(first, places, "right") - 1, tagger.weights[5]
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner) > 0)) + 1
    outside = np.where(np.arange(len(change)) == 0, 0.0, -1e9)[None]
    for run in np.split(np.arange(len(places)), breaks):
        if not len(run) or not (scores[run, 0] < scores[run, 1:].max(axis=1)).any():
            continue
        text = int(owner[run[0]])
        begin = int(places[run[0]] - first[text])
        tags = crf.viterbi(np.concatenate([outside, scores[run], outside]), change)
        bounds = np.flatnonzero(np.diff(tags))
        for start, stop in zip(bounds[:-1], bounds[1:]):
            value = texts[text][begin + start : begin + stop]
            body = value.strip()
            if tags[start + 1] and ("@" in body or sum(map(str.isdigit, body)) >= 7 or SPELLED.search(body)):
                at = int(begin + start + value.index(body))
                spans[text].append((at, at + len(body), KINDS[tags[start + 1] - 1]))
    return spans


def find_personal_data(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key and `spans` of kind email, ip, card or phone; the patterns' own are marked by_rule.

    A null or empty text has no spans; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger.faster())

    def find(bodies: list[str]) -> list[list[dict]]:
        return [with_added(rule_spans(body), more, KINDS) for body, more in zip(bodies, model_spans(bodies, shared.value))]

    return find_spans(docs, key, text, find)
