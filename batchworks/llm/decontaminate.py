"""Benchmark passages in training texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.llm.passages import LOWER, Match, PassageIndex, WordIndex, align
from batchworks.llm.textbytes import flat_utf8, row_groups

#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20
#: Bytes of an item that are enough to find a part of it, and the distance of
#: such windows. Any part of WINDOW + STEP bytes holds a whole window.
WINDOW, STEP = 64, 32
SCHEMA = "doc_id long, item_id long, start_byte long, end_byte long, edits int"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, least_bytes: int = 32) -> DataFrame:
    """``doc_id, item_id, start_byte, end_byte, edits``: every place where a
    document holds a benchmark item, or a part of one of about a hundred bytes
    or more, but for edits of at most ``edit_share`` of its bytes. Case and
    kinds of white space don't count.

    Items shorter than ``least_bytes`` are found only unchanged and as whole
    words. Blank and null items are skipped, as are null and empty texts.
    Repeated items each match. A large benchmark is looked for in blocks, one
    pass over the documents each, so what is sent to the executors stays
    bounded.
    """
    items = benchmark.where(F.col("text").rlike(r"\S")).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect() if total else []
        if own:
            found = found.unionByName(_pass(docs, [r["item_id"] for r in own], [r["text"].encode() for r in own], edit_share, least_bytes))
    return found


class ItemIndex:
    """Benchmark items as wholes and, if long, as overlapping windows."""

    def __init__(self, items: list[bytes], edit_share: float, least_bytes: int) -> None:
        self.items = items
        self.short = [n for n, item in enumerate(items) if len(item) < least_bytes]
        long = [n for n, item in enumerate(items) if len(item) >= least_bytes]
        #: Item and place in it of each indexed passage; wholes come first.
        self.parts = [(n, 0) for n in long]
        self.wholes = len(long)
        for n in long:
            last = len(items[n]) - WINDOW
            if last > 0:
                self.parts += [(n, at) for at in [*range(0, last, STEP), last]]
        passages = [items[n] if k < self.wholes else items[n][at : at + WINDOW] for k, (n, at) in enumerate(self.parts)]
        self.words, self.passages = WordIndex([items[n] for n in self.short]), PassageIndex(passages, edit_share)

    def find(self, data: np.ndarray, starts: np.ndarray) -> list[Match]:
        """Items in texts that lie end to end in ``data``. Windows that follow
        each other are one match, and those inside a whole item are none."""
        found = [Match(m.row, self.short[m.item], m.start, m.end, m.edits) for m in self.words.find(data, starts)]
        wholes: dict[tuple[int, int], list[Match]] = {}
        windows: dict[tuple[int, int], list[tuple[Match, int]]] = {}
        for m in self.passages.find(data, starts):
            item, at = self.parts[m.item]
            if m.item < self.wholes:
                wholes.setdefault((m.row, item), []).append(Match(m.row, item, m.start, m.end, m.edits))
            else:
                windows.setdefault((m.row, item), []).append((m, at))
        for own in wholes.values():
            found += own
        for (row, item), own in windows.items():
            apart = [(m, at) for m, at in own if all(m.end <= w.start or m.start >= w.end for w in wholes.get((row, item), []))]
            runs: list[list[tuple[Match, int]]] = []
            for m, at in sorted(apart, key=lambda x: (x[0].start, x[1])):
                if runs and m.start <= runs[-1][-1][0].end and 0 <= at - runs[-1][-1][1] <= WINDOW:
                    runs[-1].append((m, at))
                else:
                    runs.append([(m, at)])
            found += [self._joined(row, item, run, data[starts[row] : starts[row + 1]]) for run in runs]
        return found

    def _joined(self, row: int, item: int, run: list[tuple[Match, int]], text: np.ndarray) -> Match:
        start, end = run[0][0].start, max(m.end for m, _ in run)
        edits = sum(m.edits for m, _ in run)
        if edits and len(run) > 1:  # windows overlap, so an edit may count twice
            part = LOWER[np.frombuffer(self.items[item][run[0][1] : run[-1][1] + WINDOW], np.uint8)]
            best = align(part, np.pad(LOWER[text[start:end]], 2 * edits), edits)
            edits = best[0] if best else edits
        return Match(row, item, start, end, edits)


def _pass(docs: DataFrame, ids: list[int], texts: list[bytes], edit_share: float, least_bytes: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(texts, edit_share, least_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_utf8(batch["text"])
            for first, last in row_groups(starts, 1 << 19):
                matches = shared.value.find(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
                if matches:
                    rows = pa.array([first + m.row for m in matches])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].take(rows),
                            pa.array([ids[m.item] for m in matches], pa.int64()),
                            pa.array([m.start for m in matches], pa.int64()),
                            pa.array([m.end for m in matches], pa.int64()),
                            pa.array([m.edits for m in matches], pa.int32()),
                        ],
                        ["doc_id", "item_id", "start_byte", "end_byte", "edits"],
                    )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
