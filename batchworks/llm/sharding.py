"""Shards of near equal size by k-d tree, with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchworks.llm.textbytes import written

#: Dimensions lie in 0 to 65535; ties are broken by 32 bits of a hash.
DIMENSIONS = ("length", "language", "origin")
#: Rows of a shard that are numbered together.
CHUNK = 4096
#: Copies stay together unless they take more than this share of a shard.
TOGETHER = 0.05


def kd_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 length plus 16. All rows start as one node; a
    node that stands for several shards is cut at the weighted median (for an
    odd number, the matching share of the bytes) of the dimension in which it
    is widest, until each node is one shard. Medians are found exactly, 16
    bits of the sort key per pass, from sums that are aggregated before they
    are shuffled.

    Equal texts share a shard: a group of them has one place in every dimension,
    whatever languages and sources its copies name. Only a group that takes more
    than ``TOGETHER`` of a shard may be cut, so that shards stay near equal.
    ``slot`` numbers a shard's rows from 0. A null text counts as empty, null
    metadata as a value of its own, repeated rows stay, and an empty table gives
    an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    spread = lambda key: F.pmod(key, F.lit(1 << 16))
    own = written(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 16).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            spread(F.xxhash64("lang")).alias("language"),
            spread(F.xxhash64("source")).alias("origin"),
        )
    )
    most = (own.agg(F.sum("size")).first()[0] or 0) / shards * TOGETHER
    copies = (
        own.groupBy("text_key")
        .agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), F.min("language").alias("group_language"), F.min("origin").alias("group_origin"))
        .where(F.col("n") > 1)
    )
    apart = F.coalesce(F.col("bytes") > most, F.lit(False))
    low = F.when(apart, F.xxhash64("doc_id")).otherwise(F.shiftright("text_key", 16))
    rows = written(
        own.join(copies, "text_key", "left").select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.log2("size") * 2048, F.lit(65535)).cast("long").alias("length"),
            F.coalesce("group_language", "language").alias("language"),
            F.coalesce("group_origin", "origin").alias("origin"),
            (F.shiftleft(spread(F.col("text_key")), 16) + spread(low)).alias("tie"),
            F.lit(0).alias("node"),
            F.lit(shards).alias("span"),
        )
    )
    for _ in range((shards - 1).bit_length()):
        rows = _split(rows)
    return _number(rows)


def _split(rows: DataFrame) -> DataFrame:
    """Cut every node that stands for more than one shard in two. The table of
    cuts has a row per node, at most as many as there are shards."""
    widths = F.array(*[F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(i).alias("dimension")) for i, d in enumerate(DIMENSIONS)])
    cuts = written(
        rows.where(F.col("span") > 1)
        .groupBy("node", "span")
        .agg(F.array_max(widths)["dimension"].alias("dimension"), F.sum("size").alias("bytes"))
        .select("node", "dimension", F.lit(0).cast("long").alias("prefix"), (F.col("bytes") * F.floor(F.col("span") / 2) / F.col("span")).alias("wanted"))
    )
    chosen = F.element_at(F.array(*DIMENSIONS), F.col("dimension") + 1)
    key = F.shiftleft(chosen, 32) + F.col("tie")
    for shift in (32, 16, 0):
        digit = F.shiftright(key, shift)
        sums = (
            rows.select("node", "size", "tie", *DIMENSIONS)
            .join(F.broadcast(cuts), "node")
            .where(F.shiftright(digit, 16) == F.col("prefix"))
            .groupBy("node", digit.alias("digit"))
            .agg(F.sum("size").alias("bytes"))
        )
        before = F.sum("bytes").over(Window.partitionBy("node").orderBy("digit")) - F.col("bytes")
        last = (
            sums.withColumn("before", before)
            .join(F.broadcast(cuts.select("node", "wanted")), "node")
            .where(F.col("before") <= F.col("wanted"))
            .groupBy("node")
            .agg(F.max(F.struct("digit", "before", "bytes")).alias("last"))
        )
        cuts = written(
            cuts.join(F.broadcast(last), "node").select(
                "node",
                "dimension",
                F.col("last.digit").alias("prefix"),
                (F.col("wanted") - F.col("last.before")).alias("wanted"),
                F.col("last.bytes").alias("bytes"),
            )
        )
    bound = cuts.select("node", "dimension", (F.col("prefix") + (F.col("wanted") * 2 >= F.col("bytes")).cast("long")).alias("bound"))
    half = F.floor(F.col("span") / 2).cast("int")
    right = key >= F.col("bound")
    return written(
        rows.join(F.broadcast(bound), "node", "left").select(
            "doc_id",
            "size",
            "text_crc32",
            *DIMENSIONS,
            "tie",
            F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
            F.when(right, F.col("span") - half).when(~right, half).otherwise(F.col("span")).alias("span"),
        )
    )


def _number(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, a chunk of them per task."""
    chunks = F.lit(max(1, rows.count() // CHUNK // max(1, rows.select("node").distinct().count())))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("tie", "doc_id"), chunks))
    counts = rows.groupBy("node", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("node").orderBy("chunk")) - F.col("n")
    first = written(counts.select("node", "chunk", before.alias("first")))
    order = Window.partitionBy("node", "chunk").orderBy("tie", "doc_id")
    return (
        rows.withColumn("own", F.row_number().over(order) - 1)
        .join(first, ["node", "chunk"])
        .select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("first") + F.col("own")).alias("slot"))
    )
