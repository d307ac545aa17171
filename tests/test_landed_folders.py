"""Tables stored as folders of part files, out-of-range values and quoting."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowdeck.functions.columns import local_day_from_epoch_ms
from flowdeck.plans import ip_geo
from flowdeck.sinks.streams import quoted_identifier
from flowdeck.sources.tables import read_table
from flowdeck.streaming.counts import stream_word_count_job


def totals(df):
    return {tuple(row) for row in df.groupBy("word").agg(F.sum("count")).collect()}


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "word_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "word_messages.parquet"))
    assert totals(stream_word_count_job(spark, str(tmp_path))) == totals(stream_word_count_job(spark, sf0001))


def test_day_outside_the_calendar_is_null(spark):
    days = spark.createDataFrame([(10 ** 16,), (0,)], "ms long").select(local_day_from_epoch_ms("ms").alias("d"))
    assert [row.d for row in days.collect()] == [None, "1970-01-01"]


def test_identifier_quotes_follow_the_database(spark):
    assert quoted_identifier(spark, "jdbc:mysql://host/db", "batch_id") == "`batch_id`"
    assert quoted_identifier(spark, "jdbc:derby:memory:x", "batch_id") == '"batch_id"'


def test_refreshes_of_two_folders_do_not_mix(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        assert ip_geo.refresh_ip_geo_job(spark, folder).count() == ip_geo.enrich_ips_job(spark, folder).count()
