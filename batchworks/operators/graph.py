"""Graph jobs as iterated DataFrame joins and aggregations.

Each round's result is written with ``checkpoint()`` (reliable storage under
the session's checkpoint directory) before the next round reads it. That
keeps every round's plan the same small size and means a lost executor
recomputes at most one round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Use the session's ``spark.checkpoint.dir`` for ``checkpoint()``."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        sc.setCheckpointDir(configured)


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected graph ``src, dst``
    that is not itself the least node of its component.

    Alternates two rewrites of the edge set until it stops changing. Large
    star links every larger neighbour of a node to the least node next to it;
    small star does the same for the smaller neighbours and the node itself.
    The edges end as one star per component, after a number of rounds that
    grows with the logarithm of the longest path. The least neighbours are
    partial aggregations written before they are joined back, so adaptive
    execution can split a hub's edges over many tasks.
    """
    ensure_checkpoint_dir(edges)
    spark = edges.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/components-{uuid.uuid4().hex}"

    def stored(df: DataFrame) -> DataFrame:
        # A table read anew carries none of the filters of earlier rounds,
        # which a checkpoint keeps for the optimizer and which pile up.
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def with_least(pairs: DataFrame) -> DataFrame:
        least = stored(pairs.groupBy("node").agg(F.min("other").alias("least")))
        return pairs.join(least, "node")

    def fingerprint() -> tuple:
        return (F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("h"))

    links = stored(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .distinct()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = stored(
            with_least(both)
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        small = with_least(large).select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("least").alias("other")),
                    F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
                )
            ).alias("link")
        )
        seen = Observation(f"stars_{uuid.uuid4().hex}")
        links = stored(
            small.select("link.*")
            .where(F.col("node") != F.col("other"))
            .distinct()
            .observe(seen, *fingerprint())
        )
        after = (seen.get["n"], seen.get["h"])
        if after == before or after[0] == 0:
            return links.withColumnRenamed("other", "root")
        before = after


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the least initial label of its component.

    ``vertices``: ``id, label`` (the label a vertex starts with, usually its
    id); ``edges``: ``src, dst`` (undirected).
    """
    roots = component_roots(edges)
    labels = vertices.groupBy("id").agg(F.min("label").alias("label"))
    rooted = labels.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "label", F.coalesce("root", "id").alias("root")
    ).checkpoint()
    best = rooted.groupBy("root").agg(F.min("label").alias("label")).checkpoint()
    return rooted.drop("label").join(best, "root").select("id", "label")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 400,
    rounds_per_job: int = 10,
) -> DataFrame:
    """PageRank of a weighted directed graph ``src, dst, weight``.

    The fixed point of ``r(p) = (1 - d) / M + d * (sum over q->p of r(q)
    w(q,p) / out(q) + D / M)``, where D is the rank held by pages without
    out-edges, with ranks summing to 1. Returns ``page, rank``.

    The dangling rank D is carried by a virtual sink node: every page without
    out-edges links to it. It passes its value on to relays, each of which
    links to its part of the pages with share 1/M, so no single node links to
    all of them. Values of virtual nodes are not damped. The fixed point is
    unchanged, but no round needs a global scalar, so ``rounds_per_job`` rounds
    are chained into one Spark job and checkpointed together. Iteration stops
    when no rank moved by more than ``tolerance`` of itself over a whole block
    of rounds; if that is not reached in ``max_rounds``, an error is raised.
    """
    ensure_checkpoint_dir(edges)
    # The edge list feeds several tables below; write it once.
    edges = edges.select("src", "dst", "weight").checkpoint(eager=True)
    sink = F.lit("z")
    is_page = F.col("node").startswith("p:")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    relays = edges.sparkSession.range(parts).select(F.concat(sink, "id").alias("node"))

    def real(c: str):
        return F.concat(F.lit("p:"), F.col(c))

    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    pages = (
        edges.select(F.col("src").alias("page"))
        .unionByName(edges.select(F.col("dst").alias("page")))
        .distinct()
    )
    nodes = pages.join(
        out_weight.select(F.col("src").alias("page"), F.lit(True).alias("has_out")), "page", "left"
    ).select(real("page").alias("node"), F.col("has_out").isNotNull().alias("has_out"))
    nodes = nodes.checkpoint(eager=True)
    m = nodes.count()
    if m == 0:
        return nodes.select(F.col("node").alias("page"), F.lit(0.0).alias("rank"))
    links = edges.join(out_weight, "src").select(
        real("src").alias("src"), real("dst").alias("dst"), (F.col("weight") / F.col("out_w")).alias("share")
    )
    to_sink = nodes.where(~F.col("has_out")).select(F.col("node").alias("src"), sink.alias("dst"), F.lit(1.0).alias("share"))
    to_relays = relays.select(sink.alias("src"), F.col("node").alias("dst"), F.lit(1.0).alias("share"))
    relay = F.concat(sink, F.pmod(F.xxhash64("node"), F.lit(parts)))
    from_relays = nodes.select(relay.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / m).alias("share"))
    # Shares are hash-partitioned by source like each round's ranks (the
    # output of a grouping by node), so the join needs no shuffle and every
    # round shuffles only the inflow.
    share = (
        links.unionByName(to_sink)
        .unionByName(to_relays)
        .unionByName(from_relays)
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    virtual = relays.unionByName(share.sparkSession.range(1).select(sink.alias("node")))
    everyone = nodes.select("node").unionByName(virtual)
    present = everyone.select("node", F.lit(0.0).alias("inflow")).checkpoint(eager=True)

    def step(ranks: DataFrame) -> DataFrame:
        flow = share.join(ranks.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("inflow")
        )
        total = flow.unionByName(present).groupBy("node").agg(F.sum("inflow").alias("inflow"))
        damped = F.lit((1 - damping) / m) + F.lit(damping) * F.col("inflow")
        value = F.when(is_page, damped).otherwise(F.col("inflow"))
        return total.select("node", value.alias("rank"))

    start = nodes.select("node", F.lit(1.0 / m).alias("rank"))
    dangling = nodes.where(~F.col("has_out")).count() / m
    ranks = start.unionByName(virtual.select("node", F.lit(dangling).alias("rank")))
    ranks = ranks.checkpoint(eager=True)
    done = 0
    while done < max_rounds:
        block = ranks
        for _ in range(min(rounds_per_job, max_rounds - done)):
            block = step(block)
        block = block.checkpoint(eager=True)
        done += rounds_per_job
        moved = (
            block.alias("n")
            .join(ranks.alias("o"), "node")
            .where(is_page)
            .agg(F.max(F.abs(F.col("n.rank") - F.col("o.rank")) / F.col("n.rank")))
            .first()[0]
        )
        ranks = block
        if moved is not None and moved <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tolerance} of themselves after {done} rounds")
    return ranks.where(is_page).select(
        F.substring("node", 3, 1 << 30).alias("page"), "rank"
    )
