"""Report tables and staged intermediate results.

A report table is append-only. On Parquet it is partitioned by ``run_id``,
so the rows one run appended can be read back by partition pruning alone;
on JDBC the executors write their partitions in batches.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowdeck.session import run_folder, work_root
from flowdeck.sources.jdbc import read_jdbc

log = logging.getLogger(__name__)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the work root and read it back.

    Used where one result feeds several actions: the work runs once, and the
    lineage of what follows starts at the written table, so a lost executor
    re-reads a file instead of recomputing the whole plan.
    """
    path = run_folder(df.sparkSession, f"stage/{name}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", columns: dict[str, str] | None = None,
               batch_size: int = 1000, max_connections: int = 16) -> None:
    """Write ``df`` over JDBC with typed values (nulls stay null).

    ``columns`` renames result columns to an existing table's names.
    Rows are dealt to ``max_connections`` partitions, so the query keeps its
    own parallelism and a large result does not open thousands of connections.
    """
    out = df
    if columns:
        out = out.select([F.col(c).alias(columns.get(c, c)) for c in df.columns])
    writer = out.repartition(max_connections).write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size)).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


class ReportTable:
    """An append-only table that a report job adds its rows to."""

    def __init__(self, path: str | None = None, jdbc_url: str | None = None,
                 jdbc_table: str | None = None, properties: dict[str, str] | None = None,
                 columns: dict[str, str] | None = None):
        if (path is None) == (jdbc_url is None):
            raise ValueError("give either a Parquet path or a JDBC url")
        self.path = path
        self.jdbc_url = jdbc_url
        self.jdbc_table = jdbc_table
        self.properties = properties or {}
        self.columns = columns

    @classmethod
    def in_work_root(cls, spark: SparkSession, name: str) -> "ReportTable":
        """The Parquet report table ``name`` under the shared work root."""
        return cls(path=f"{work_root(spark)}/reports/{name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the table, whichever run appended them."""
        if self.jdbc_url is not None:
            found = read_jdbc(spark, self.jdbc_url, self.jdbc_table, self.properties)
            return found.withColumnsRenamed({own: name for name, own in (self.columns or {}).items()})
        return spark.read.parquet(self.path).drop("run_id")

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``; return the appended rows as a DataFrame.

        On Parquet the returned rows are read back from this run's partition,
        so the report is computed once however often it is read afterwards.
        """
        if self.jdbc_url is not None:
            # Both the database and the caller read the rows, so they are computed once, before.
            written = stage(df, "report_rows")
            write_jdbc(written, self.jdbc_url, self.jdbc_table, self.properties, "append", self.columns)
            return written
        run_id = "r" + uuid.uuid4().hex
        # Each run writes its own partition folder, with its own commit area,
        # so concurrent appends to one table cannot disturb each other.
        df.write.mode("errorifexists").parquet(f"{self.path}/run_id={run_id}")
        log.info("appended run %s to %s", run_id, self.path)
        # Read back with this frame's schema: older runs in the table may
        # carry other columns, and must not decide what this run looks like.
        schema = T.StructType(df.schema.fields + [T.StructField("run_id", T.StringType())])
        written = df.sparkSession.read.schema(schema).option("basePath", self.path) \
            .parquet(f"{self.path}/run_id={run_id}")
        return written.where(F.col("run_id") == run_id).select(*df.columns)


class FigureTable:
    """A report table whose figures can be corrected key by key.

    ``keys`` names a figure, such as a day and a zone. The table is stored as
    Parquet with one partition per value of the first key. Correcting a figure
    replaces its partition and leaves the files of all others as they are.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All figures, with the columns of ``schema``; none if the table does not exist yet."""
        try:
            # The declared schema keeps key values text, whatever they look like.
            return spark.read.schema(schema).parquet(self.path).select(schema.names)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def correct(self, figures: DataFrame) -> DataFrame:
        """Write those ``figures`` that the table lacks or holds otherwise; return them.

        Running it again with the same figures writes nothing.
        """
        part = self.keys[0]
        stored = self.read(figures.sparkSession, figures.schema)
        changed = stage(_without(figures, stored, figures.columns), "changed_figures")
        if not changed.isEmpty():
            touched = changed.select(part).distinct()
            # Written elsewhere first: a partition can't be read while it is replaced.
            whole = stage(changed.unionByName(_without(stored.join(touched, part, "left_semi"), changed, self.keys)), "touched_days")
            (whole.repartition(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(part).parquet(self.path))
        return changed


def _without(rows: DataFrame, others: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` that none of ``others`` equals in ``columns``; nulls are equal."""
    same = [rows[name].eqNullSafe(others[name]) for name in columns]
    return rows.join(others, reduce(lambda a, b: a & b, same), "left_anti")
