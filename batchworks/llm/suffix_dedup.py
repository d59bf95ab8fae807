"""Long byte strings that occur more than once are removed from texts.

The suffixes that can start a repeat are found with a difference cover: of any
two places in any two texts, some shift shorter than the cover's period takes
both onto places of the cover. So two equal strings of 400 bytes hold equal
strings of 268 bytes at cover places. Step one ranks the cover places (one in
11) by names of these 268 bytes. Step two names the 400 bytes of suffixes that
lead to a repeated cover name, and ranks these in the same way.

Copies share long strings, which need no look at every suffix: step one also
names 532 bytes at anchors, places that the bytes around them choose, so that a
shared passage has the same ones wherever it stands. If such a string occurs
again, 133 suffixes are repeats, and only the first of their copies, in order
of document and place, takes part in step two.

A bucket holds the names of one hash range and is all that a task keeps in
memory. Names that meet before they are sent are reduced to the first of them,
so a passage in very many documents does not fill its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.llm.textbytes import bucketed, flat_utf8, row_groups, written

#: Every difference of two places modulo PERIOD occurs between two of these.
COVER = np.array([0, 1, 3, 17, 21, 58, 65, 73, 100, 105, 111, 124])
PERIOD = 133
#: Names sorted by one task at a time, and names sent off together.
BUCKET_NAMES, SENT_NAMES = 1_000_000, 2_000_000
#: Stands for a null id between the steps.
NO_ID = -(1 << 63)
#: Text that is stored together.
BUCKET_BYTES = 1 << 26
SCHEMA = "bucket int, docs binary, counts binary, places binary, names binary, known binary"
FOUND = "part int, docs binary, counts binary, places binary, later binary"


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += right
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    return out


def block_names(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit name of the ``width`` bytes, a power of two from 8, at each
    place. Eight bytes name themselves; longer names are made from two."""
    names = np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    half = 8
    while half < width:
        names, half = _mix(names[:-half], names[half:]), half * 2
    return names


def string_names(blocks: np.ndarray, width: int, length: int, places: np.ndarray) -> np.ndarray:
    """Names of the ``length`` bytes from the given places on, made from
    names of ``width`` bytes; the last of these overlaps the one before."""
    names = blocks[places]
    for step in [*range(width, length - width, width), length - width]:
        names = _mix(names, blocks[places + step])
    return names


def anchors(data: np.ndarray, span: int) -> np.ndarray:
    """Places chosen by the bytes around them, at least one in every ``span``
    places: those whose 16 bytes have the least name of some ``span`` in a row.
    Equal passages have the same ones, wherever they stand."""
    values = block_names(data, 16).astype(np.uint32)
    if len(values) < span:
        return np.zeros(0, np.int64)

    def sliding(pick: np.ufunc, row: np.ndarray) -> np.ndarray:
        width = 1
        while width * 2 <= span:
            row, width = pick(row[:-width], row[width:]), width * 2
        return pick(row[: len(row) - (span - width)], row[span - width :])

    least = np.pad(sliding(np.minimum, values), span - 1)
    return np.flatnonzero(sliding(np.maximum, least) == values)


def ranked(doc: np.ndarray, place: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether its name occurs again, and whether it does so
    at an earlier place, by document and place."""
    order = np.argsort(name)
    same = name[order][1:] == name[order][:-1]
    again, later = np.zeros(len(name), bool), np.zeros(len(name), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    own = np.flatnonzero(again)
    own = own[np.lexsort((place[own], doc[own], name[own]))]
    new = np.append(True, name[own][1:] != name[own][:-1])[: len(own)]
    first = own[new][np.cumsum(new) - 1]
    later[own] = (doc[own] != doc[first]) | (place[own] != place[first])
    return again, later


def shortened(names: np.ndarray, buckets: int) -> np.ndarray:
    """Names with only 40 bits besides their bucket. They are enough where a
    chance match costs a second look and nothing else."""
    buckets = np.uint64(buckets)
    return names // buckets % np.uint64(1 << 40) * buckets + names % buckets


class Outbox:
    """Names on their way to their buckets, with the document and the place of
    each. Documents are listed once for each batch and bucket. Of equal names
    only the first is sent, marked as known to occur again; the places of the
    others follow without names."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, doc: np.ndarray, place: np.ndarray, name: np.ndarray) -> None:
        self.waiting.append((doc, place.astype(np.uint32), name))
        self.size += len(name)

    def send(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if self.size < least:
            return
        doc, place, name = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
        self.waiting, self.size = [], 0
        known, settled = ranked(doc, place, name)
        rows = []
        if settled.any():
            rows.append((int(name[0] % np.uint64(self.buckets)), *_packed(doc[settled], place[settled]), b"", b""))
        doc, place, name, known = doc[~settled], place[~settled], name[~settled], known[~settled]
        bucket = (name % np.uint64(self.buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        doc, place, name, known, bucket = doc[order], place[order], name[order], known[order], bucket[order]
        edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            rows.append((int(bucket[a]), *_packed(doc[a:b], place[a:b]), pack_planes(name[a:b] // np.uint64(self.buckets)), known[a:b].tobytes()))
        kinds = [pa.int32(), *[pa.binary()] * 5]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "counts", "places", "names", "known"])


def _packed(doc: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    return doc[first].tobytes(), np.diff(np.append(first, len(doc))).astype(np.uint32).tobytes(), pack_places(place)


def pack_planes(values: np.ndarray) -> bytes:
    """All lowest bytes first, so that mostly empty higher bytes shrink to
    nothing when shuffle files are compressed."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_places(place: np.ndarray) -> bytes:
    return pack_planes(np.diff(place.astype(np.uint32), prepend=np.uint32(0)))


def unpack_places(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_planes(packed, np.uint32), dtype=np.uint32)


def _read_places(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    docs, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), k) for c, k in (("docs", np.int64), ("counts", np.uint32)))
    return np.repeat(docs, counts), np.concatenate([np.zeros(0, np.uint32), *[unpack_places(p) for p in rows["places"].to_pylist()]])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)
    return list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))


def _repeated(bucket: pa.Table, parts: int) -> pa.Table:
    """Rank one bucket and keep the places whose name occurs again, with a bit
    for those that are not the first of their name. Places leave together for
    each of ``parts`` groups of documents, not document by document."""
    named = pc.greater(pc.binary_length(bucket["names"]), 0)
    settled_doc, settled_place = _read_places(bucket.filter(pc.invert(named)))
    bucket = bucket.filter(named)
    doc, place = _read_places(bucket)
    names = [np.zeros(0, np.uint64), *[unpack_planes(n, np.uint64) for n in bucket["names"].to_pylist()]]
    again, later = ranked(doc, place, np.concatenate(names))
    again |= np.frombuffer(b"".join(bucket["known"].to_pylist()), bool)
    doc = np.concatenate([doc[again], settled_doc])
    place = np.concatenate([place[again], settled_place])
    later = np.concatenate([later[again], np.ones(len(settled_doc), bool)])
    part = (_mix(doc.view(np.uint64), np.uint64(1)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((place, doc, part))
    doc, place, later, part = doc[order], place[order], later[order], part[order]
    rows = [(int(part[a]), *_packed(doc[a:b], place[a:b]), np.packbits(later[a:b]).tobytes()) for a, b in _runs(part)]
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["part", "docs", "counts", "places", "later"])


def _documents(found: pa.Table) -> pa.Table:
    """``doc_id, first, later`` for one group of documents: the first place of
    each name, and the others."""
    doc, place = _read_places(found)
    sizes = [int(np.frombuffer(c, np.uint32).sum()) for c in found["counts"].to_pylist()]
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(found["later"].to_pylist(), sizes, strict=True)]
    later = np.concatenate(bits).astype(bool)
    order = np.lexsort((place, doc))
    doc, place, later = doc[order], place[order], later[order]
    pieces = [(place[a:b], later[a:b]) for a, b in _runs(doc)]
    return pa.table(
        {
            "doc_id": pa.array([doc[a] for a, _ in _runs(doc)], pa.int64()),
            "first": pa.array([pack_places(p[~o]) for p, o in pieces], pa.binary()),
            "later": pa.array([pack_places(p[o]) for p, o in pieces], pa.binary()),
        }
    )


def _places_by_document(named: DataFrame, parts: int) -> DataFrame:
    """``doc_id, first, later, size``: the repeated places of each document
    that has any, and the bytes that they take."""

    def repeated(bucket: pa.Table) -> pa.Table:
        return _repeated(bucket, parts)

    found = named.groupBy("bucket").applyInArrow(repeated, FOUND)
    places = found.groupBy("part").applyInArrow(_documents, "doc_id long, first binary, later binary")
    return places.withColumn("size", F.octet_length("first") + F.octet_length("later"))


def _joined(batch: pa.RecordBatch, row: int, *columns: str) -> np.ndarray:
    packed = [batch[c][row].as_py() for c in columns]
    return np.concatenate([np.zeros(0, np.int64), *[unpack_places(p) for p in packed if p]]).astype(np.int64)


def covered(places: np.ndarray, before: int, after: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie from ``before`` ahead of one of ``places``
    to ``after`` behind it, the end excluded."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, np.minimum(np.maximum(places - before, 0), length), 1)
    np.add.at(steps, np.minimum(places + after, length), -1)
    return np.cumsum(steps[:-1]) > 0


def merged_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of start and end for the union of ranges; ranges that touch are one."""
    if len(starts) == 0:
        return np.zeros((0, 2), np.int64)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return np.stack([starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]], axis=1)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts anywhere else, in this document or another; overlapping strings
    count, and all are judged on the input. ``n_spans`` counts the runs of
    removed bytes and ``kept`` has the rest, which may cut a character. Null
    and empty texts, and texts shorter than ``length``, lose nothing. Rows
    that repeat a ``doc_id`` are expected to repeat the text too; if not, they
    share their removed places.
    """
    if length < PERIOD + 31:
        raise ValueError(f"length must be at least {PERIOD + 31}")
    short, long = length - PERIOD + 1, length + PERIOD - 1
    width = 1 << (short.bit_length() - 1)
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Places are later sent to where the texts are, and texts stay there.
    texts = bucketed(texts, "doc_id", total // BUCKET_BYTES + 8)

    def cover_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Names of the shorter string at every cover place, and of the longer
        one at every anchor. A place is sent as twice its number, plus one for
        the longer string."""
        out = Outbox(cover_buckets)
        for batch in batches:
            data, starts = flat_utf8(batch["text"])
            ids = batch["doc_id"].to_numpy()
            for first, last in row_groups(starts, 1 << 18):
                edges = starts[first : last + 1] - starts[first]
                part, sizes = data[starts[first] : starts[last]], np.diff(edges)
                if sizes.max() < length:
                    continue
                blocks = block_names(part, width)
                grid = (np.arange(0, int(sizes.max()), PERIOD)[:, None] + COVER).ravel()
                room = np.where(sizes >= length, np.searchsorted(grid, sizes - short, "right"), 0)
                row = np.repeat(np.arange(len(sizes)), room)
                place = grid[np.arange(int(room.sum())) - np.repeat(np.cumsum(room) - room, room)]
                names = string_names(blocks, width, short, place + edges[row])
                out.add(ids[first + row], place * 2, shortened(names, cover_buckets))
                chosen = anchors(part, PERIOD)
                row = np.searchsorted(edges, chosen, "right") - 1
                fits = chosen + long <= edges[row + 1]
                chosen, row = chosen[fits], row[fits]
                out.add(ids[first + row], (chosen - edges[row]) * 2 + 1, string_names(blocks, width, long, chosen))
            yield from out.send(SENT_NAMES)
        yield from out.send()

    cover_buckets = total * (len(COVER) + 2) // PERIOD // BUCKET_NAMES + 1
    repeated = written(_places_by_document(texts.mapInArrow(cover_names, SCHEMA), cover_buckets), only_use=True)

    def suffix_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Outbox(suffix_buckets)
        for batch in batches:
            ids, text = batch["doc_id"].to_numpy(), batch["text"]
            for row in range(batch.num_rows):
                data, _ = flat_utf8(text.slice(row, 1))
                if len(data) >= length:
                    room, later = len(data) - length + 1, _joined(batch, row, "later")
                    likely = covered(_joined(batch, row, "first", "later") >> 1, PERIOD - 1, 1, room)
                    able = np.flatnonzero(likely & ~covered(later[later & 1 == 1] >> 1, 0, PERIOD, room))
                    if len(able):
                        out.add(np.full(len(able), ids[row]), able, string_names(block_names(data, width), width, length, able))
                        yield from out.send(SENT_NAMES)
        yield from out.send()

    # A place takes four bytes and stands for up to PERIOD / len(COVER) suffixes.
    suffix_buckets = (repeated.agg(F.sum("size")).first()[0] or 0) // 4 * PERIOD // len(COVER) // BUCKET_NAMES + 1
    # The ids alone are often small enough for Spark to filter texts before it shuffles them.
    concerned = texts.join(written(repeated.select("doc_id")), "doc_id", "left_semi")
    suffixes = written(_places_by_document(concerned.join(repeated, "doc_id").mapInArrow(suffix_names, SCHEMA), suffix_buckets), only_use=True)

    def removed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for row in range(batch.num_rows):
                cover, suffix = _joined(batch, row, "first", "later"), _joined(batch, row, "suffix_first", "suffix_later")
                cover = cover[cover & 1 == 1] >> 1
                runs.append(merged_runs(np.append(cover, suffix), np.append(cover + long, suffix + length)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.binary())], ["doc_id", "runs"])

    removed = written(
        repeated.join(suffixes.select("doc_id", F.col("first").alias("suffix_first"), F.col("later").alias("suffix_later")), "doc_id", "left")
        .mapInArrow(removed_runs, "doc_id long, runs binary")
        .where(F.octet_length("runs") > 0),
        only_use=True,
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                data, _ = flat_utf8(batch["text"].slice(row, 1))
                runs = np.frombuffer(batch["runs"][row].as_py() or b"", np.int64).reshape(-1, 2)
                edges = [0, *runs.ravel().tolist(), len(data)]
                left = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(left), len(runs), left))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = texts.join(removed, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
