"""Per-batch sinks for micro-batches: console previews and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowdeck.sinks.tables import write_jdbc
from flowdeck.sources.jdbc import read_jdbc


def stream_preview(stream: DataFrame, checkpoint: str, rows: int = 10, interval: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch (console sink, append mode)."""
    writer = (stream.writeStream.format("console").option("numRows", rows).option("truncate", "false")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def text_batch_writer(root: str):
    """``foreachBatch`` handler saving each batch's one string column as its own text folder.

    The folder ``root/batch_id=N`` is overwritten, so a retried batch
    replaces its earlier attempt.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").text(f"{root}/batch_id={int(batch_id)}")
    return handle


def quoted_identifier(spark: SparkSession, url: str, name: str) -> str:
    """``name`` in the identifier quotes of the database at ``url``."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str] | None = None, quote: str | None = None,
                      query: str | None = None):
    """``foreachBatch`` handler appending each batch to a JDBC table exactly once.

    Rows carry the columns ``query_id`` and ``batch_id``. Before appending,
    rows of the same query and batch left by an earlier, interrupted attempt
    are deleted (the delete runs as the JDBC session's init statement of a
    one-row count query), so a retried batch replaces its partial write
    instead of duplicating it. Other streams, and runs on another checkpoint,
    keep their rows: unless ``query`` names the stream, its id is the one that
    Spark saves in the checkpoint. The table must already exist with both
    columns. Their names are quoted as Spark's dialect of the database does,
    or with ``quote``.
    """
    props = dict(properties or {})

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = query or spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not name:
            raise ValueError("outside a running stream, name the query whose rows these are")
        by_query, by_batch = (f"{quote}{column}{quote}" if quote else quoted_identifier(spark, url, column)
                              for column in ("query_id", "batch_id"))
        own = "{} = '{}' AND {} = {}".format(by_query, name.replace("'", "''"), by_batch, int(batch_id))
        probe = f"(SELECT COUNT(*) AS n FROM {table} WHERE {own}) leftover"
        left = read_jdbc(spark, url, probe, {**props, "sessionInitStatement": f"DELETE FROM {table} WHERE {own}"}).first()[0]
        if left:
            raise RuntimeError(f"rows of batch {batch_id} remain in {table} after the delete")
        write_jdbc(batch.withColumns({"query_id": F.lit(name), "batch_id": F.lit(int(batch_id)).cast("bigint")}),
                   url, table, props)
    return handle
