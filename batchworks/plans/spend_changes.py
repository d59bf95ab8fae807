"""The customer spend report kept current while order lines are corrected.

A change is a signed order line: a new line counts +1, a cancelled one -1, and a
corrected one is its old form at -1 and its new form at +1. The stored report is
updated from these alone, never from all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.functions.cleanse import money_round
from batchworks.plans.retail import enrich_orders_exact
from batchworks.sources.workspace import path_exists
from batchworks.streaming.keyed_table import KeyedTable

GROUP = ["region", "segment", "category"]
SUMS = ["lines", "revenue", "priced", "units", "counted", "customers"]
_GROUP_TYPES = "region string, segment string, category string"


def _added_up(rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sums per key, without keys that have no line left."""
    types = dict(rows.dtypes)
    return rows.groupBy(*keys).agg(*[F.sum(s).cast(types[s]).alias(s) for s in sums]).where(F.col("lines") != 0)


class SpendReport:
    """Revenue, units, distinct customers and mean line per region, segment and
    category, under ``path``.

    Two keyed tables hold the sums of each group, and how many lines each
    customer has in it; a customer counts from the first line to the last. A line
    must be taken back with the same customer and product attributes that it was
    entered with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        self.groups = KeyedTable(
            spark,
            f"{self.path}/groups",
            f"{_GROUP_TYPES}, lines bigint, revenue decimal(24,2), priced bigint, units bigint, counted bigint, customers bigint",
            GROUP,
            buckets,
        )
        self.members = KeyedTable(spark, f"{self.path}/members", f"{_GROUP_TYPES}, customer_id string, lines bigint", [*GROUP, "customer_id"], buckets)

    def _listed(self, log: str) -> dict[str, int]:
        if not path_exists(self.spark, f"{self.path}/{log}"):
            return {}
        return {r["delivery"]: r["v"] for r in self.spark.read.schema("delivery string, v int").parquet(f"{self.path}/{log}").collect()}

    def _list(self, log: str, delivery: str, version: int) -> None:
        row = self.spark.createDataFrame([(delivery, version)], "delivery string, v int")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/{log}")

    def apply(self, delivery: str, changes: DataFrame, customers: DataFrame, products: DataFrame) -> bool:
        """Add a delivery of changes: order lines with a ``change`` of +1 or -1.
        One that was applied before, by its name, changes nothing and returns
        False. One that was stopped half way must come again before any other."""
        applied, started = self._listed("applied"), self._listed("started")
        if delivery in applied:
            return False
        stopped = set(started) - set(applied) - {delivery}
        if stopped:
            raise ValueError(f"apply the stopped delivery {stopped.pop()!r} again first")
        version = len(applied)
        if delivery not in started:
            self._list("started", delivery, version)
        lines = [
            enrich_orders_exact(changes.where(F.col("change") == sign), customers, products).withColumn("change", F.lit(sign).cast("bigint"))
            for sign in (1, -1)
        ]
        change, revenue, quantity = F.col("change"), F.col("line_revenue"), F.col("quantity")
        moved = (
            reduce(DataFrame.unionByName, lines)
            .groupBy(*GROUP, "customer_id")
            .agg(
                F.sum(change).alias("lines"),
                F.coalesce(F.sum(F.when(change > 0, revenue).otherwise(-revenue)), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
                F.coalesce(F.sum(F.when(revenue.isNotNull(), change)), F.lit(0)).alias("priced"),
                F.coalesce(F.sum(change * quantity), F.lit(0)).alias("units"),
                F.coalesce(F.sum(F.when(quantity.isNotNull(), change)), F.lit(0)).alias("counted"),
            )
            .persist()
        )
        keys = [*GROUP, "customer_id"]
        visits = moved.where(F.col("customer_id").isNotNull() & (F.col("lines") != 0)).select(*keys, "lines")
        before = self.members.stored(visits, version)
        both = before.withColumn("new", F.lit(0).cast("bigint")).unionByName(visits.select(*keys, F.lit(0).cast("bigint").alias("lines"), F.col("lines").alias("new")))
        counts = both.groupBy(*keys).agg(F.sum("lines").alias("old"), F.sum("new").alias("new"))
        joined = ((F.col("old") + F.col("new") > 0).cast("bigint") - (F.col("old") > 0).cast("bigint")).alias("customers")
        zero = F.lit(0).cast("bigint")
        came = counts.where(F.col("new") != 0).select(*GROUP, zero.alias("lines"), F.lit(0).cast("decimal(24,2)").alias("revenue"), *[zero.alias(s) for s in SUMS[2:5]], joined)
        sums = moved.select(*GROUP, *SUMS[:5], zero.alias("customers")).unionByName(came)
        changed = sums.groupBy(*GROUP).agg(*[F.sum(s).cast(dict(sums.dtypes)[s]).alias(s) for s in SUMS]).persist()
        self.groups.merge(changed, version, lambda stored, new: _added_up(stored.unionByName(new), GROUP, SUMS))
        self.members.merge(visits, version, lambda stored, new: _added_up(stored.unionByName(new), keys, ["lines"]))
        self._list("applied", delivery, version)
        changed.unpersist()
        moved.unpersist()
        return True

    def read(self) -> DataFrame:
        """The report in the layout of ``retail.customer_spend``."""
        mean = F.col("revenue") / F.col("priced").cast("decimal(13,0)")
        return self.groups.read().select(
            *GROUP,
            F.when(F.col("priced") > 0, money_round(F.col("revenue"))).alias("gross_revenue"),
            F.when(F.col("counted") > 0, F.col("units")).alias("units_sold"),
            F.col("customers").alias("unique_customers"),
            F.when(F.col("priced") > 0, money_round(mean)).alias("avg_order_line"),
        )
