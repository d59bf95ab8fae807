"""A stored click log from which the clicks of single users can be erased.

The log lies in parts by user, so all clicks of one user are in one part, and an
erasure rewrites only the parts that hold clicks of the users concerned. Their
old files are replaced, so nothing of these clicks stays in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.functions.cleanse import trim_spaces
from batchworks.operators.latest import latest_per_key
from batchworks.plans.profiles import CLEANSED_PROFILES_SQL, cleanse_profiles
from batchworks.sources.files import write_partitioned
from batchworks.sources.tables import TABLE_SCHEMAS
from batchworks.sources.workspace import path_exists

PART = "user_part"


def closed_accounts(profiles: DataFrame) -> DataFrame:
    """``user_id``, without outer spaces, of users whose latest profile says that
    the account is closed. One that was opened again is not closed."""
    known = cleanse_profiles(profiles).withColumn("user_id", trim_spaces("user_id")).where(F.col("user_id").isNotNull())
    last = latest_per_key(known, ["user_id"], order=["updated_ts", "source", "status"], payload=["status"])
    return last.where(F.col("status") == "closed").select("user_id")


class ErasableClicks:
    """The click log under ``path``, in ``parts`` parts by user. Choose ``parts``
    once, so that a part is a few files; a very active user's part is written by
    up to ``spread`` tasks."""

    def __init__(self, spark: SparkSession, path: str, parts: int = 64, spread: int = 4):
        self.spark, self.path, self.parts, self.spread = spark, path.rstrip("/"), parts, spread

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(trim_spaces("user_id")), F.lit(self.parts)).cast("int")

    def store(self, clicks: DataFrame) -> None:
        """Write the log, replacing the parts that ``clicks`` has rows for."""
        share = F.pmod(F.xxhash64("event_time", "page", "event_type"), F.lit(self.spread))
        placed = clicks.withColumn(PART, self._part())
        write_partitioned(placed.repartition(PART, share), self.path, [PART])

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{TABLE_SCHEMAS['user_events']}, {PART} int").parquet(self.path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], TABLE_SCHEMAS["user_events"])
        return self._rows().drop(PART)

    def erase(self, users: DataFrame) -> list[int]:
        """Erase all clicks of ``users`` (``user_id`` without outer spaces) and
        return the parts that were rewritten. Erasing again changes nothing; after
        a stop, running it again finishes the work."""
        if not path_exists(self.spark, self.path):
            return []
        erased = users.select(F.col("user_id").alias("erased")).where(F.col("erased").isNotNull()).distinct()
        own = trim_spaces("user_id") == F.col("erased")
        # At most one row per part comes back.
        touched = sorted(r[0] for r in self._rows().join(erased, own, "left_semi").select(PART).distinct().collect())
        if not touched:
            return []
        left = self._rows().where(F.col(PART).isin(touched)).join(erased, own, "left_anti")
        filled = {r[0] for r in left.select(PART).distinct().collect()}
        if filled:
            write_partitioned(left, self.path, [PART])
        for part in set(touched) - filled:
            self.spark.createDataFrame([], TABLE_SCHEMAS["user_events"]).write.mode("overwrite").parquet(f"{self.path}/{PART}={part}")
        return touched


# Reference SQL (DuckDB dialect) over user_events and profile_updates.
CLICKS_WITHOUT_CLOSED_ACCOUNTS_SQL = f"""
WITH r AS (SELECT trim(user_id, ' ') AS id, status,
                  row_number() OVER (PARTITION BY trim(user_id, ' ') ORDER BY updated_ts DESC NULLS LAST, source DESC NULLS LAST, status DESC) AS rn
           FROM ({CLEANSED_PROFILES_SQL}))
SELECT e.* FROM user_events e
WHERE NOT EXISTS (SELECT 1 FROM r WHERE rn = 1 AND status = 'closed' AND id = trim(e.user_id, ' '))
"""
