"""Streams of visits and search logins over several batches and restarts, and resume offsets."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa

from flowdeck import schemas
from flowdeck.plans.text_jobs import pair_with_one
from flowdeck.sources.streams import kafka_options, landing_stream
from flowdeck.sources.tables import from_collection, read_text
from flowdeck.streaming import offsets as O
from flowdeck.streaming import visits as V
from flowdeck.streaming.tables import BatchTable
from tests.conftest import assert_same_rows, duckdb_rows
from tests.test_streaming import message_stream, split_table, write_landing

UTC = datetime.UTC


def test_jobs_match_sql(spark, sf001):
    assert_same_rows(O.topic_resume_offsets_job(spark, sf001), duckdb_rows(sf001, O.TOPIC_RESUME_OFFSETS_SQL))
    assert_same_rows(V.stream_search_logins_job(spark, sf001), duckdb_rows(sf001, V.STREAM_SEARCH_LOGINS_SQL))


def test_visits_over_batches_and_a_restart(spark, sf001, tmp_path):
    """Batches cut visits anywhere; the query stops midway and goes on. Each visit is still written once."""
    path = os.path.join(sf001, "access_messages.parquet")
    bounds = ["2024-01-01 00:00:00", "2024-03-03 01:00:00", "2024-03-03 01:20:00", "2024-04-02 00:00:00", "2024-04-02 12:00:00",
              "2030-01-01 00:00:00"]
    parts = split_table(path, [f"timestamp >= '{a}+00' AND timestamp < '{b}+00' ORDER BY timestamp" for a, b in zip(bounds, bounds[1:])])
    landing, visits, waiting = str(tmp_path / "in"), BatchTable(str(tmp_path / "visits")), BatchTable(str(tmp_path / "open"))

    def run():
        V.visitor_session_stream(message_stream(spark, landing), visits, waiting, str(tmp_path / "ck"),
                                 available_now=True).awaitTermination()

    write_landing(landing, parts[:2])
    run()
    early = {tuple(row) for row in visits.read(spark).select(V.VISIT_COLUMNS).collect()}
    write_landing(landing, parts)
    run()
    rows = visits.read(spark)
    assert rows.select("batch_id").distinct().count() > 2 and early
    assert early <= {tuple(row) for row in rows.select(V.VISIT_COLUMNS).collect()}
    assert_same_rows(rows.select(V.VISIT_COLUMNS), duckdb_rows(sf001, V.STREAM_VISITOR_SESSIONS_SQL))


def test_a_visit_ends_when_nothing_can_extend_it(spark, tmp_path):
    def message(offset, arrived, sent, ip="a"):
        at = datetime.datetime(2024, 3, 1, tzinfo=UTC) + datetime.timedelta(seconds=arrived)
        local = datetime.datetime(2024, 3, 1, 8) + datetime.timedelta(seconds=sent)
        return {"key": None, "value": f'{ip}\t{local}\t"GET /{offset} HTTP/1.1" \t200\t-'.encode(), "topic": "access",
                "partition": 0, "offset": offset, "timestamp": at}

    def visits_after(name, batches):
        kinds = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                           ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
        write_landing(str(tmp_path / name), [pa.Table.from_pylist(batch, schema=kinds) for batch in batches])
        table = BatchTable(str(tmp_path / f"{name}-visits"))
        V.visitor_session_stream(message_stream(spark, str(tmp_path / name)), table, BatchTable(str(tmp_path / f"{name}-open")),
                                 str(tmp_path / f"{name}-ck"), available_now=True).awaitTermination()
        return sorted((row.ip, row.requests) for row in table.read(spark).collect())

    first = [message(0, 0, 0), message(1, 1800, 1800), message(2, 3700, 1899), message(2, 3700, 1899)]  # the third is late
    assert visits_after("exactly", [first, [message(3, 5400, 5400, "b")]]) == []
    assert visits_after("after", [first, [message(3, 5401, 5401, "b")]]) == [("a", 2)]
    assert visits_after("extended", [first[:2], [message(3, 5400, 3600)], [message(4, 7201, 7201, "b")]]) == [("a", 3)]


def test_searches_meet_logins_in_any_order(spark, sf001, tmp_path):
    searches, logins = str(tmp_path / "searches"), str(tmp_path / "logins")
    days = ["< '2024-04-01'", ">= '2024-04-01' AND {0} < '2024-05-01'", ">= '2024-05-01'"]
    write_landing(searches, split_table(os.path.join(sf001, "access_messages.parquet"),
                                        ["timestamp " + day.format("timestamp") for day in days]))
    write_landing(logins, split_table(os.path.join(sf001, "login_flow.parquet"), [
        "Date IS NULL OR Date " + days[0], *["Date " + day.format("Date") for day in days[1:]]]))
    table = BatchTable(str(tmp_path / "pairs"))
    login_stream = landing_stream(spark, logins, schemas.USER_FLOW_LANDED, max_files_per_trigger=1)
    query = V.search_login_stream(message_stream(spark, searches), login_stream, table, str(tmp_path / "ck"), available_now=True)
    query.awaitTermination()
    assert_same_rows(table.read(spark).drop("batch_id"), duckdb_rows(sf001, V.STREAM_SEARCH_LOGINS_SQL))
    states = [sum(each["numRowsTotal"] for each in progress["stateOperators"]) for progress in map(
        lambda progress: json.loads(progress.json), query.recentProgress)]
    assert states[-1] < max(states)  # rows that can't find a match any more are gone


def test_resume_offsets(spark):
    at = [("t", 0, 5), ("t", 0, 6), ("t", 0, 6), ("t", 0, 9), ("t", 1, 3), ("t", 2, 3), ("t", 3, 3), ("T", 0, 1)]
    messages = spark.createDataFrame(at, "topic string, partition int, offset long")
    saved = spark.createDataFrame([("t", 0, 0, 6), ("t", 1, 0, 1), ("t", 2, 0, 99), ("u", 7, 0, 8)],
                                  "topic string, partition int, fromOffset long, untilOffset long")
    resume = O.topic_resume_offsets(messages, saved)
    assert {tuple(row) for row in resume.collect()} == {
        ("t", 0, 5, 10, 6, 6, 2, 0), ("t", 1, 3, 4, 1, 3, 1, 2), ("t", 2, 3, 4, 99, 4, 0, 0), ("t", 3, 3, 4, None, 4, 0, 0),
        ("T", 0, 1, 2, None, 2, 0, 0), ("u", 7, None, None, 8, 8, 0, 0)}
    assert O.waiting_messages(messages.distinct(), resume).count() == 3
    assert json.loads(O.starting_offsets(resume, "t")) == {"t": {"0": 6, "1": 3, "2": 4, "3": 4}}


def test_saved_offsets_reach_the_kafka_reader(spark):
    saved = spark.createDataFrame([("t", 0, 6), ("t", 0, 4), ("t", 2, 1), ("u", 1, 8)], "topic string, partition int, until_offset long")
    options = kafka_options("host:9092", "t", O.saved_starting_offsets(saved, "t", partitions=4))
    assert options["subscribe"] == "t" and options["failOnDataLoss"] == "true"
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 6, "1": -1, "2": 1, "3": -1}}


def test_small_readers(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a b\n\nc\n")
    assert [tuple(row) for row in read_text(spark, str(tmp_path / "lines.txt")).collect()] == [
        ("lines.txt", "a b"), ("lines.txt", ""), ("lines.txt", "c")]
    words = from_collection(spark, [("a",), (None,)], "word string")
    assert [row[-1] for row in pair_with_one(words, "word").collect()] == [1, 1]
