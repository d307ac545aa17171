"""Tables that micro-batches write to, safe under batch retries.

``BatchTable`` gives every batch its own partition (``batch_id=N``) and
overwrites only that partition, so a retried batch replaces its partial
output instead of duplicating it. ``UpdateLog`` records changed rows of a
keyed result per batch; the current result is the latest row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class BatchTable:
    """A Parquet table with one partition per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches so far, with ``batch_id`` (BIGINT) first."""
        df = spark.read.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")
        rest = [c for c in df.columns if c != "batch_id"]
        return df.select(F.col("batch_id").cast("bigint"), *rest)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, without looking at the others."""
        return spark.read.parquet(f"{self.path}/batch_id={int(batch_id)}")

    def batches(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("batch_id").distinct()


class UpdateLog:
    """Changed rows of a keyed result, one partition per batch.

    Writing costs only the changed rows; reading takes, per key, the row of
    the highest batch. ``compact`` writes the current result as a snapshot
    beside the log; later reads start from the newest snapshot and read only
    the batch partitions after it (pruned by ``batch_id``), so reading does
    not slow down as the stream ages. Nothing is deleted.
    """

    def __init__(self, path: str, keys: list[str]):
        self.table = BatchTable(path)
        self.keys = keys
        self.snapshots = f"{self.table.path}.snapshots"

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(df, batch_id)

    def _latest_snapshot(self, spark: SparkSession):
        try:
            snaps = spark.read.option("basePath", self.snapshots).parquet(f"{self.snapshots}/upto=*")
        except AnalysisException:
            return None, None
        upto = snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            return None, None
        return int(upto), snaps.where(F.col("upto") == upto).drop("upto")

    def current(self, spark: SparkSession) -> DataFrame:
        upto, snapshot = self._latest_snapshot(spark)
        rows = self.table.read(spark)
        if upto is not None:
            rows = rows.where(F.col("batch_id") > upto)
            values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
            rows = snapshot.select(F.lit(upto).cast("bigint").alias("batch_id"), *self.keys, *values) \
                .unionByName(rows.select("batch_id", *self.keys, *values))
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        latest = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        return latest.select(*self.keys, *values)

    def compact(self, spark: SparkSession) -> int:
        """Snapshot the current result as of the newest batch; return that batch id."""
        upto = self.table.read(spark).agg(F.max("batch_id")).first()[0]
        target = f"{self.snapshots}/upto={int(upto)}"
        try:
            spark.read.parquet(target).limit(0).collect()
            return int(upto)
        except AnalysisException:
            pass
        self.current(spark).write.mode("errorifexists").parquet(target)
        return int(upto)
