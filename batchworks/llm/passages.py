"""Known passages in texts, found by shared character sequences and confirmed
by banded alignment."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Length in bytes of the sequences that passages and texts are compared by.
Q = 8
LOWER = np.array([c + 32 if 65 <= c <= 90 else 32 if c < 33 else c for c in range(256)], np.uint8)
LETTERS = np.array([c < 128 and chr(c).isalnum() for c in range(256)])
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number; places past the last full
    sequence are left out."""
    count = max(len(data) - Q + 1, 0)
    out = np.empty(count, np.uint64)
    for at in range(min(Q, count)):
        out[at::Q] = np.frombuffer(data, "<u8", (count - at + Q - 1) // Q, at)
    return out


def align(pattern: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``pattern`` into some part of ``text``, and where
    that part ends; None as soon as more than ``budget`` are needed. Only
    diagonals that stay inside ``text`` are computed, so ``text`` should be
    hardly longer than the pattern."""
    band = max(len(text) - len(pattern), 0) + 1
    far = len(pattern) + band + 1
    padded = np.concatenate([text, np.zeros(band + len(pattern), np.uint8)])
    slope = np.arange(band)
    row = np.zeros(band + 1, np.int64)
    row[-1] = far
    for i, byte in enumerate(pattern.tolist()):
        here = np.minimum(row[:-1] + (padded[i : i + band] != byte), row[1:] + 1)
        here -= slope
        np.minimum.accumulate(here, out=row[:-1])
        row[:-1] += slope
        if i % 8 == 7 and row.min() > budget:
            return None
    best = int(row[:-1].argmin())
    return (int(row[best]), min(best + len(pattern), len(text))) if row[best] <= budget else None


def within_budget(patterns: np.ndarray, texts: np.ndarray, budget: int) -> np.ndarray:
    """For each row whether ``align`` of its pattern and text stays within the
    budget. All patterns have one length, and all texts one that isn't less."""
    band = texts.shape[1] - patterns.shape[1] + 1
    slope = np.arange(band, dtype=np.int32)
    row = np.zeros((len(texts), band + 1), np.int32)
    row[:, -1] = texts.shape[1] + 1
    for i in range(patterns.shape[1]):
        here = np.minimum(row[:, :-1] + (texts[:, i : i + band] != patterns[:, i : i + 1]), row[:, 1:] + 1)
        here -= slope
        np.minimum.accumulate(here, axis=1, out=row[:, :-1])
        row[:, :-1] += slope
    return row[:, :-1].min(axis=1) <= budget


@dataclass
class Match:
    row: int
    item: int
    start: int
    end: int
    edits: int


class PassageIndex:
    """An inverted index from byte sequences to their places in the passages.

    ``edit_share`` of a passage's bytes may differ. With ``window`` only the
    sequence of the least hash in each run of that many enters the index
    (winnowing), and a quarter of them has to be met; without it all do, and a
    text region must share as many as the q-gram lemma says that the allowed
    edits leave."""

    def __init__(self, passages: list[bytes], edit_share: float, window: int = 0) -> None:
        self.passages = [LOWER[np.frombuffer(p, np.uint8)] for p in passages]
        codes, items, places, self.budget, self.needed = [], [], [], [], []
        for number, passage in enumerate(self.passages):
            own = grams(passage)
            place = np.arange(len(own))
            budget = int(len(passage) * edit_share)
            if window and len(own):
                runs = np.lib.stride_tricks.sliding_window_view(own * MIX, min(window, len(own)))
                place = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
                needed = max(1, len(place) // 4)
            else:
                budget = max(0, min(budget, (len(own) - 1) // Q))
                needed = max(1, len(own) - budget * Q)
            codes.append(own[place])
            items.append(np.full(len(place), number))
            places.append(place)
            self.budget.append(budget)
            self.needed.append(needed)
        code = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        self.codes, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.items = np.concatenate([np.zeros(0, np.int64), *items]).astype(np.int64)[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)[order]
        self.budgets, self.least = np.array(self.budget, np.int64), np.array(self.needed, np.int64)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self._slots(self.codes)] = True

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return ((codes * MIX) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray) -> list[Match]:
        """Passages in texts that lie end to end in ``data``. Shared sequences
        are counted per passage and band of diagonals; bands overlap by half,
        so the diagonals of one allowed alignment always share a band."""
        if not len(self.codes) or len(data) < Q:
            return []
        data = LOWER[data]
        code = grams(data)
        at = np.flatnonzero(self.maybe[self._slots(code)])
        slot = np.minimum(np.searchsorted(self.codes, code[at]), len(self.codes) - 1)
        known = self.codes[slot] == code[at]
        at, slot = at[known], slot[known]
        row = np.searchsorted(starts, at, "right") - 1
        whole = at + Q <= starts[row + 1]
        at, slot, row = at[whole], slot[whole], row[whole]
        times = self.count[slot]
        entry = np.repeat(self.first[slot] - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
        item = self.items[entry]
        width = self.budgets[item] + 1
        diagonal = np.repeat(at, times) - self.places[entry] + len(data)
        key = (np.repeat(row, times) * len(self.passages) + item) << 28 | diagonal // width
        keys, count = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        item = (keys >> 28) % len(self.passages)
        likely = count >= self.least[item]
        likely[likely] = self._alignable(data, starts, keys[likely], item[likely])
        found: dict[tuple[int, int, int], Match] = {}
        for key_, number in zip(keys[likely].tolist(), item[likely].tolist(), strict=True):
            row_ = (key_ >> 28) // len(self.passages)
            budget, passage = self.budget[number], self.passages[number]
            from_ = (key_ & ((1 << 28) - 1)) * (budget + 1) - len(data)
            low, high = max(from_ - budget, int(starts[row_])), min(from_ + 3 * budget + 2 + len(passage), int(starts[row_ + 1]))
            region = data[low:high]
            exact = region.tobytes().find(passage.tobytes())
            if exact >= 0:
                edits, start, end = 0, low + exact, low + exact + len(passage)
            else:
                # Zero bytes match nothing; around the region they let an
                # alignment leave out the passage's first or last bytes.
                room = 2 * budget
                padded = np.pad(region, room)
                forward = align(passage, padded, budget)
                if forward is None:
                    continue
                edits, stop = forward
                back = align(passage[::-1], padded[max(0, stop - len(passage) - budget) : stop][::-1], budget)
                start = max(low, low + stop - room - (back[1] if back else len(passage)))
                end = min(high, low + stop - room)
            found.setdefault((row_, number, end), Match(row_, number, start - int(starts[row_]), end - int(starts[row_]), edits))
        return list(found.values())

    def _alignable(self, data: np.ndarray, starts: np.ndarray, keys: np.ndarray, items: np.ndarray) -> np.ndarray:
        """False for candidates that no alignment confirms. Those of equally
        long passages are aligned together, which is far faster than each
        alone; where there are few of a length, all stay."""
        keep = np.ones(len(keys), bool)
        rows = (keys >> 28) // len(self.passages)
        sizes = np.array([len(self.passages[n]) for n in items.tolist()], np.int64)
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            budget = self.budget[items[same[0]]]
            width = size + 8 * budget + 2
            tile = max((1 << 20) // width, 1)
            for own in (same[i : i + tile] for i in range(0, len(same), tile)):
                if len(own) < 8:
                    continue
                low = (keys[own] & ((1 << 28) - 1)) * (budget + 1) - len(data) - budget
                place = low[:, None] + np.arange(-2 * budget, width - 2 * budget)
                inside = (place >= np.maximum(low, starts[rows[own]])[:, None]) & (place < starts[rows[own] + 1][:, None])
                texts = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
                keep[own] = within_budget(np.stack([self.passages[n] for n in items[own].tolist()]), texts, budget)
        return keep


class WordIndex:
    """Short passages, which count only where a text holds them unchanged and
    not as a part of longer words."""

    def __init__(self, passages: list[bytes]) -> None:
        self.passages = [LOWER[np.frombuffer(p, np.uint8)].tobytes().strip() for p in passages]
        self.by_start: dict[tuple[int, int], list[int]] = {}
        for number, passage in enumerate(self.passages):
            if passage:
                key = min(len(passage), Q), int.from_bytes(passage[:Q], "little")
                self.by_start.setdefault(key, []).append(number)
        self.codes = {
            size: np.array(sorted(code for own, code in self.by_start if own == size), np.uint64) for size in {k[0] for k in self.by_start}
        }

    def find(self, data: np.ndarray, starts: np.ndarray) -> list[Match]:
        """Passages in texts that lie end to end in ``data``."""
        if not self.codes or not len(data):
            return []
        data = LOWER[data]
        inside = LETTERS[data]
        inside[1:] &= inside[:-1].copy()
        inside[starts[:-1][starts[:-1] < len(data)]] = False
        at = np.flatnonzero(~inside)
        code = grams(np.pad(data, (0, Q - 1), constant_values=32))[at]
        found = []
        for size, known in self.codes.items():
            own = code & np.uint64((1 << 8 * size) - 1)
            hit = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
            for start, key in zip(at[hit].tolist(), own[hit].tolist(), strict=True):
                row = int(np.searchsorted(starts, start, "right")) - 1
                for number in self.by_start[size, key]:
                    if self._stands_alone(data[starts[row] : starts[row + 1]], start - int(starts[row]), self.passages[number]):
                        place = start - int(starts[row])
                        found.append(Match(row, number, place, place + len(self.passages[number]), 0))
        return found

    @staticmethod
    def _stands_alone(text: np.ndarray, start: int, passage: bytes) -> bool:
        end = start + len(passage)
        if text[start:end].tobytes() != passage:
            return False
        before, own, behind = (
            part.decode("utf-8", "ignore") for part in (text[max(start - 4, 0) : start].tobytes(), passage, text[end : end + 4].tobytes())
        )
        return not (before[-1:].isalnum() and own[:1].isalnum()) and not (own[-1:].isalnum() and behind[:1].isalnum())
