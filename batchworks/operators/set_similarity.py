"""Pairs of sets that share most of their parts.

Two sets can only reach a similarity if they share one of a few rare parts: with
parts ranked from rare to frequent, the first parts of each set, its prefix, must
have one in common. Sets therefore meet on the parts of their prefixes, and a
part that very many sets have is hardly ever in a prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def character_runs(text: Column, length: int = 3) -> Column:
    """The distinct runs of ``length`` characters in a text; a shorter text is
    its own only run."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (length - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def similar_sets(sets: DataFrame, key: str, parts: str, least: float) -> DataFrame:
    """``key_a, key_b, similarity`` with ``key_a < key_b`` for all pairs of sets
    whose shared parts make up at least ``least`` of the parts in either.

    ``key`` is unique and ``parts`` an array of distinct texts. Empty sets have
    no partner.
    """
    listed = sets.select(F.col(key).alias("key"), F.explode(parts).alias("part"))
    frequency = listed.groupBy("part").agg(F.count("*").alias("n"))
    ranked = (
        listed.join(frequency, "part")
        .groupBy("key")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "part"))), lambda p: p["part"]).alias("parts"))
        .withColumn("size", F.size("parts"))
    )
    # The margin keeps 0.7 * 10 from being rounded up to 8 parts.
    needed = F.ceil(F.col("size") * least - 1e-9).cast("int")
    prefixes = ranked.select("*", F.explode(F.slice("parts", F.lit(1), F.col("size") - needed + 1)).alias("rare"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    sizes = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * least - 1e-9
    met = a.join(b, (F.col("a.rare") == F.col("b.rare")) & (F.col("a.key") < F.col("b.key")) & sizes)
    # A pair is looked at once, under the first part that both prefixes hold.
    first = F.array_intersect("a.parts", "b.parts")
    shared = F.size(first)
    pairs = met.where(first[0] == F.col("a.rare")).select(
        F.col("a.key").alias("key_a"),
        F.col("b.key").alias("key_b"),
        (shared / (F.col("a.size") + F.col("b.size") - shared)).alias("similarity"),
    )
    return pairs.where(F.col("similarity") >= least)
