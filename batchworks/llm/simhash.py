"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles. Fingerprints that differ in few bits are linked, and linked texts,
directly or through others, form a group.

Links are found by the generalised pigeonhole principle. The 64 bits are
divided into parts, bits that tend to agree going to the same part. Part i
gets its own threshold t_i so that the sum of (t_i + 1) is the allowed
distance plus one; two fingerprints within that distance then differ in at
most t_i bits in some part i. Thresholds are chosen by dynamic programming
over the number of probes and of candidates that each would cause.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.llm.textbytes import kept
from batchworks.operators.graph import component_roots

#: How often each of the 8 bits is set in each byte value, highest bit first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
#: Fingerprints read by the driver to estimate candidate counts.
SAMPLE = 2048
#: Fingerprints of one probe value that are compared in one tile.
TILE = 2048


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text: A-Z lower-cased, words cut at ASCII
    white space. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends][: max(1, len(words) - shingle_words + 1)]
    digest = xxhash.xxh64_digest
    totals = np.zeros((8, 256), np.int64)
    step = 1 << 16
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        last = ends[at + shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
        hashes = b"".join([digest(joined[s : e - 1], seed) for s, e in zip(some, last, strict=False)])
        values = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        totals += np.bincount(values.ravel(), minlength=2048).reshape(8, 256)
    bits = (totals @ BYTE_BITS) * 2 > len(starts)
    return int.from_bytes(np.packbits(bits.ravel()).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every document;
    a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint((t.as_buffer().to_pybytes() if t.is_valid else b""), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bit positions of a 0/1 matrix into ``parts`` of near equal
    size, each grown from the bit most correlated with what it holds."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    likeness = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, out = set(range(bits.shape[1])), []
    for part in range(parts):
        width = len(free) // (parts - part)
        rest = sorted(free)
        own = [rest[int(likeness[np.ix_(rest, rest)].sum(axis=1).argmax())]]
        free.remove(own[0])
        while len(own) < width:
            rest = sorted(free)
            own.append(rest[int(likeness[np.ix_(rest, own)].sum(axis=1).argmax())])
            free.remove(own[-1])
        out.append(own)
    return out


def plan_probes(sample: np.ndarray, count: int, max_bits: int) -> list[tuple[int, int]]:
    """``(mask, threshold)`` of each part that is probed, for ``count`` distinct
    fingerprints of which ``sample`` (unsigned 64-bit) is a part.

    The cost of a threshold is the probes it writes plus the candidate pairs
    it lets through, estimated from the sample's own pairs. For every number
    of parts, dynamic programming spends the threshold total on the parts;
    the cheapest plan wins. Every plan finds all links.
    """
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
    left, right = np.triu_indices(min(len(sample), 1024), 1)
    differ = sample[left] ^ sample[right]
    best: tuple[float, list[tuple[int, int]]] = (float("inf"), [])
    for parts in range(2, max_bits + 2):
        masks = [sum(1 << (63 - b) for b in own) for own in correlated_parts(bits, parts)]
        spend = {0: (0.0, [])}
        for mask in masks:
            width, apart = mask.bit_count(), np.bitwise_count(differ & np.uint64(mask))
            new: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for threshold in range(-1, min(3, max_bits) + 1):
                probes = sum(comb(width // 2, k) for k in range(threshold + 1))
                share = (np.count_nonzero(apart <= threshold) + 0.5) / (len(apart) + 1) if threshold >= 0 else 0.0
                cost = count * probes + count * count / 2 * share / 200
                for used, (so_far, chosen) in spend.items():
                    total = used + threshold + 1
                    if total <= max_bits + 1 and so_far + cost < new.get(total, (float("inf"),))[0]:
                        new[total] = (so_far + cost, [*chosen, (mask, threshold)] if threshold >= 0 else chosen)
            spend = new
        best = min(best, spend.get(max_bits + 1, (float("inf"), [])), key=lambda x: x[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def probe_values(mask: int, threshold: int) -> list[int]:
    """Masks that keep a part's bits but for up to ``threshold`` of them. Two
    fingerprints that differ in that many bits of the part share a value once
    each has dropped the bits that only it has set."""
    own = [1 << b for b in range(64) if mask >> b & 1]
    return [_signed(mask & ~sum(drop)) for k in range(threshold + 1) for drop in combinations(own, k)]


def linked_in_tile(tile: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links among a tile's fingerprints: each linked
    one with the first of its group. Distances are computed for a few rows at
    a time, so memory stays at those rows times the tile."""

    def near(rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(tile[rows, None] ^ tile) <= max_bits

    everyone = np.arange(len(tile))
    degree = np.concatenate([near(everyone[i : i + 256]).sum(axis=1) for i in range(0, len(tile), 256)])
    label = everyone.copy()
    waiting = degree > 1
    for first in np.flatnonzero(waiting):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = np.array([first])
        while len(reached):
            ahead = np.zeros(len(tile), bool)
            for i in range(0, len(reached), 256):
                ahead |= near(reached[i : i + 256]).any(axis=0)
            reached = np.flatnonzero(ahead & waiting)
            waiting[reached] = False
            label[reached] = first
    child = np.flatnonzero(label != everyone)
    return tile[child], tile[label[child]]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links that connect all distinct fingerprints (``bits``)
    within ``max_bits`` of each other, directly or through others.

    Fingerprints that share a probe value are compared with each other. A
    value shared by very many is cut into blocks and every two blocks meet in
    a tile of their own, so no task holds more than two blocks of one value,
    and a tile returns at most one link per member.
    """
    sample = distinct.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE).toPandas()["bits"].to_numpy(np.int64)
    plan = plan_probes(sample.view(np.uint64), distinct.count(), max_bits)
    probes = None
    for part, (mask, threshold) in enumerate(plan):
        values = F.array_distinct(
            F.transform(F.array(*[F.lit(m).cast("long") for m in probe_values(mask, threshold)]), lambda m: m.bitwiseAND(F.col("bits")))
        )
        own = distinct.select(F.lit(part).alias("part"), F.explode(values).alias("value"), "bits")
        probes = own if probes is None else probes.unionByName(own)
    crowded = kept(
        probes.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2 * TILE)
    )
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / F.lit(TILE)).cast("int")
    own_block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    tiles = (
        probes.join(crowded, ["part", "value"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own_block)
        .select("part", "value", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            offsets = members.offsets.to_numpy()
            flat = members.values.to_numpy().view(np.uint64)
            found = [linked_in_tile(flat[a:b], max_bits) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            src = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.uint64)
            dst = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    return tiles.mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the least
    ``doc_id`` that can be reached over links of at most ``max_bits`` differing
    bits. Equal fingerprints are one node, so a large group of copies adds no
    pairs. Null and empty texts have fingerprint 0 and are linked like any
    other; an empty table gives an empty result; only ``doc_id`` and ``text``
    are read, whatever other columns there are.
    """
    marked = kept(fingerprints(docs, shingle_words))
    nodes = kept(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(fingerprint_links(nodes.select("bits"), max_bits))
    rooted = kept(
        nodes.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
            "bits", "first_id", F.coalesce("root", "bits").alias("root")
        )
    )
    least = kept(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = kept(rooted.join(least, "root").select("bits", "component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
