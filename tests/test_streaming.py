"""Stream jobs over landings cut into several files (one micro-batch per file).

Landings are built from the sample tables: each file gets a later
modification time, and ``maxFilesPerTrigger=1`` turns every file into one
batch, so per-batch results can be checked against the file's rows.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowdeck import schemas
from flowdeck.plans import game_metrics as M
from flowdeck.plans import game_reports as G
from flowdeck.sources.streams import from_starts, landing_stream, partition_starts
from flowdeck.streaming import counts as SC
from flowdeck.streaming import stateful as ST
from flowdeck.streaming.tables import BatchTable, UpdateLog
from tests.conftest import assert_same_rows, duckdb_rows


def write_landing(folder, tables):
    """Write each pyarrow table as its own file, in order of modification time."""
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 1000
    for i, table in enumerate(tables):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (start + i * 10, start + i * 10))


def split_table(path, where_clauses):
    con = duckdb.connect()
    return [con.sql(f"SELECT * FROM read_parquet('{path}') WHERE {w}").to_arrow_table() for w in where_clauses]


def message_stream(spark, folder):
    return landing_stream(spark, folder, schemas.MESSAGE, max_files_per_trigger=1)


WORD_PARTS = ["partition = 0", "partition = 1", "partition = 2"]


@pytest.fixture(scope="module")
def word_landing(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("words"))
    parts = split_table(os.path.join(sf001, "word_messages.parquet"), WORD_PARTS)
    write_landing(folder, parts)
    return folder, parts


def _tokens(table):
    counts = Counter()
    for v in table.column("value").to_pylist():
        counts.update(v.decode("utf-8").split(" "))
    return counts


def test_word_count_per_batch(spark, word_landing, tmp_path):
    folder, parts = word_landing
    table = BatchTable(str(tmp_path / "out"))
    SC.count_per_batch(message_stream(spark, folder), SC.batch_word_count, table, str(tmp_path / "ck"),
                       available_now=True).awaitTermination()
    got = table.read(spark).collect()
    by_batch = {}
    for r in got:
        by_batch.setdefault(r.batch_id, {})[r.word] = r["count"]
    assert sorted(by_batch) == [0, 1, 2]
    assert [by_batch[i] for i in range(3)] == [dict(_tokens(p)) for p in parts]


def test_restart_reads_only_new_files(spark, sf001, tmp_path):
    folder = str(tmp_path / "land")
    parts = split_table(os.path.join(sf001, "word_messages.parquet"), WORD_PARTS)
    write_landing(folder, parts[:2])
    table = BatchTable(str(tmp_path / "out"))
    ck = str(tmp_path / "ck")
    SC.count_per_batch(message_stream(spark, folder), SC.batch_word_count, table, ck,
                       available_now=True).awaitTermination()
    path = os.path.join(folder, "part-002.parquet")
    pq.write_table(parts[2], path)
    SC.count_per_batch(message_stream(spark, folder), SC.batch_word_count, table, ck,
                       available_now=True).awaitTermination()
    rows = table.read(spark)
    assert sorted(r.batch_id for r in rows.select("batch_id").distinct().collect()) == [0, 1, 2]
    total = Counter()
    for r in rows.collect():
        total[r.word] += r["count"]
    want = Counter()
    for p in parts:
        want.update(_tokens(p))
    assert total == want


def test_batches_start_from_zero(spark, tmp_path):
    rows = [[(None, b"a a b", "t", 0, 0)], [(None, b"a", "t", 0, 1)]]
    folder = str(tmp_path / "land")
    import pyarrow as pa
    tables = [pa.table({"key": pa.array([r[0] for r in b], pa.binary()), "value": [r[1] for r in b],
                        "topic": [r[2] for r in b], "partition": pa.array([r[3] for r in b], pa.int32()),
                        "offset": pa.array([r[4] for r in b], pa.int64()),
                        "timestamp": pa.array([None] * len(b), pa.timestamp("us", tz="UTC"))}) for b in rows]
    write_landing(folder, tables)
    table = BatchTable(str(tmp_path / "out"))
    SC.count_per_batch(message_stream(spark, folder), SC.batch_word_count, table, str(tmp_path / "ck"),
                       available_now=True).awaitTermination()
    got = sorted((r.batch_id, r.word, r["count"]) for r in table.read(spark).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1)]


def test_key_count_keeps_null_group(spark):
    batch = spark.createDataFrame([(None, b"x"), (None, b"y"), (b"web ", b"z"), (b"web", b"z")],
                                  "key binary, value binary")
    got = {r.key: r["count"] for r in SC.batch_key_count(batch).collect()}
    assert got == {None: 2, "web ": 1, "web": 1}


def test_offset_ranges_and_occupations(spark):
    batch = spark.createDataFrame(
        [(b"1|20|M|chef|1\n", "users", 0, 5), (b"2|30|F| chef |1\n", "users", 0, 6),
         (b"3|40|F|chef|1\n", "users", 1, 7), (b"4|50|F\n", "users", 0, 7)],
        "value binary, topic string, partition int, offset bigint")
    ranges = {(r.partition): (r.from_offset, r.until_offset, r.size) for r in SC.batch_offset_ranges(batch).collect()}
    assert ranges == {0: (5, 8, 3), 1: (7, 8, 1)}
    got = sorted(tuple(r) for r in SC.batch_occupation_counts_with_offsets(batch).collect())
    assert got == [(" chef ", 1, "users", 0, 5, 8), ("chef", 1, "users", 0, 5, 8), ("chef", 1, "users", 1, 7, 8)]


def test_retried_batch_replaces_rows(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    table.write(df, 0)
    table.write(df, 0)
    assert table.read(spark).count() == 1


def test_resume_from_seeds(spark, word_landing, tmp_path):
    folder, parts = word_landing
    seeds = spark.createDataFrame([("word_lines", 0, 0, 57), ("word_lines", 1, 1000, 1012), ("devices", 2, 0, 15)],
                                  schemas.SAVED_OFFSET)
    counts = BatchTable(str(tmp_path / "c"))
    folder = str(tmp_path / "land")
    write_landing(folder, parts)
    present = spark.read.schema(schemas.MESSAGE).parquet(folder)

    def run():
        SC.resume_word_count(message_stream(spark, folder), present, seeds, "word_lines", counts,
                             BatchTable(str(tmp_path / "r")), str(tmp_path / "ck"), available_now=True).awaitTermination()

    run()
    total = Counter()
    for r in counts.read(spark).collect():
        total[r.word] += r["count"]
    want = Counter()
    for p in parts:
        for v, part, off in zip(p.column("value").to_pylist(), p.column("partition").to_pylist(),
                                p.column("offset").to_pylist()):
            if (part == 0 and off >= 57) or (part == 1 and off >= 1012):
                want.update(v.decode("utf-8").split(" "))
    assert total == want

    # Made-up messages that arrive after the first run, in an unseeded and in a new partition.
    first = counts.read(spark).agg(F.max("batch_id")).first()[0]
    later = [(None, b"late one", "word_lines", 2, 10 ** 9, None), (None, b"late two", "word_lines", 77, 0, None)]
    spark.createDataFrame(later, schemas.MESSAGE).write.mode("append").parquet(folder)
    run()
    new = counts.read(spark).where(F.col("batch_id") > first).groupBy("word").agg(F.sum("count")).collect()
    assert {tuple(row) for row in new} == {("late", 2), ("one", 1), ("two", 1)}


def test_seeded_start_ignores_other_topics(spark):
    msgs = spark.createDataFrame([("t", 0, 1), ("t", 0, 5), ("t", 1, 3)], "topic string, partition int, offset bigint")
    seeds = spark.createDataFrame([("t", 0, 0, 5), ("u", 1, 0, 0)], schemas.SAVED_OFFSET)
    assert [(r.partition, r.offset) for r in from_starts(msgs, partition_starts(msgs, seeds, "t"), "t").collect()] == [(0, 5)]


def test_device_day_in_local_zone(spark):
    # 2024-01-01 16:00:00 UTC is already 2024-01-02 in UTC+8
    ms = 1704124800000
    batch = spark.createDataFrame([(f'{{"message": "ts\\u0002{ms}\\u0001sn\\u0002SN1"}}'.encode(),),
                                   ("{'message': 'ts=1\\u0001sn=SN1'}".encode(),)], "value binary")
    got = [tuple(r) for r in SC.batch_device_daily_count(batch).collect()]
    assert got == [("2024-01-02", "SN1", 1)]


def test_json_keys_per_batch(spark):
    batch = spark.createDataFrame([(b'{"a":1}',), (b'{"a":2,"b":{"c":3}}',), (b"[1]",), (b"not json",)],
                                  "value binary")
    assert sorted(r.key for r in SC.batch_json_keys(batch).collect()) == ["a", "b"]


def test_running_word_count(spark, word_landing, tmp_path):
    folder, parts = word_landing
    log = UpdateLog(str(tmp_path / "log"), ["word"])
    ST.running_word_count(message_stream(spark, folder), log, str(tmp_path / "ck"),
                          available_now=True).awaitTermination()
    want = Counter()
    for p in parts:
        want.update(_tokens(p))
    assert {r.word: r["count"] for r in log.current(spark).collect()} == dict(want)


def test_final_offset_records(spark, word_landing, tmp_path):
    folder, parts = word_landing
    records = BatchTable(str(tmp_path / "rec"))
    ST.offset_record_stream(message_stream(spark, folder), BatchTable(str(tmp_path / "c")), records,
                            str(tmp_path / "ck"), available_now=True).awaitTermination()
    got = {r.partition: (r.from_offset, r.until_offset, r.record) for r in
           ST.latest_offset_records(spark, records).collect()}
    for p in parts:
        part = p.column("partition")[0].as_py()
        offs = p.column("offset").to_pylist()
        frm, until, record = got[part]
        assert (frm, until) == (min(offs), max(offs) + 1)
        assert record == (f'{{"topic":"word_lines","partition":{part},"fromOffset":{min(offs)},'
                          f'"untilOffset":{max(offs) + 1}}}')


@pytest.fixture(scope="module")
def flow_landing(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("flow"))
    months = ["2024-03", "2024-04", "2024-05", "2024-06"]
    parts = split_table(os.path.join(sf001, "user_flow.parquet"),
                        [f"file_name LIKE '%{m}.json'" for m in months])
    write_landing(folder, [p for p in parts if p.num_rows])
    return folder


def flow_stream(spark, folder, sf001):
    schema = spark.read.parquet(os.path.join(sf001, "user_flow.parquet")).schema
    return landing_stream(spark, folder, schema, max_files_per_trigger=1)


def test_stream_daily_active_accounts(spark, sf001, flow_landing, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ["day", "zone_id"])
    ST.daily_active_accounts_stream(flow_stream(spark, flow_landing, sf001), log, str(tmp_path / "ck"),
                                    available_now=True).awaitTermination()
    assert log.table.batches(spark).count() > 1
    assert_same_rows(log.current(spark), duckdb_rows(sf001, G.DAILY_ACTIVE_ACCOUNTS_SQL))


def test_stream_daily_recharge_totals(spark, sf001, flow_landing, tmp_path):
    totals = UpdateLog(str(tmp_path / "t"), ["day", "zone_id"])
    ST.daily_recharge_stream(flow_stream(spark, flow_landing, sf001), totals, str(tmp_path / "ck"),
                             available_now=True).awaitTermination()
    got = totals.current(spark).select("day", "zone_id", "orders", "payers", "amount")
    assert_same_rows(got, duckdb_rows(sf001, M.DAILY_RECHARGE_TOTALS_SQL))


ACCESS_PARTS = ['"offset" % 3 = 0', '"offset" % 3 = 1', '"offset" % 3 = 2', '"offset" % 5 = 0']


def test_interval_trigger_runs_batches(spark, word_landing, tmp_path):
    folder, parts = word_landing
    table = BatchTable(str(tmp_path / "out"))
    query = SC.start_stream_word_count(message_stream(spark, folder), table, str(tmp_path / "ck"), "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    total = Counter()
    for r in table.read(spark).collect():
        total[r.word] += r["count"]
    want = Counter()
    for p in parts:
        want.update(_tokens(p))
    assert total == want


def _write_json_flow(folder, sf001, months):
    """Land action rows of the given delivery months as JSON Lines files named like the shipper's."""
    import json as _json
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    start = time.time() - 1000
    for i, month in enumerate(months):
        rows = con.execute(f"""
            SELECT Date, Time, Op, Uid, Data, UserData FROM read_parquet('{os.path.join(sf001, "user_flow.parquet")}')
            WHERE file_name = 'game_z_node00_s101_UserFlow_{month}.json'""").fetchall()
        path = os.path.join(folder, f"game_z_node00_s101_UserFlow_{month}.json")
        with open(path, "w") as out:
            for date, t, op, uid, data, user in rows:
                rec = {"Date": date, "Time": t, "Op": op, "Uid": uid, "UserData": user,
                       "Data": None if data is None else [{"Type": d["Type"], "Data": _json.loads(d["Data"])
                                                           if d["Data"] and d["Data"][0] in "{[" else d["Data"]}
                                                          for d in data]}
                out.write(_json.dumps(rec) + "\n")
        os.utime(path, (start + i * 10, start + i * 10))


def test_json_landing_stream_with_restart(spark, sf001, tmp_path):
    from flowdeck.sources.streams import user_flow_json_stream
    folder = str(tmp_path / "json")
    _write_json_flow(folder, sf001, ["2024-03", "2024-04"])
    log = UpdateLog(str(tmp_path / "log"), ["day", "zone_id"])
    ck = str(tmp_path / "ck")
    ST.daily_active_accounts_stream(user_flow_json_stream(spark, folder, 1), log, ck,
                                    available_now=True).awaitTermination()
    _write_json_flow(folder, sf001, ["2024-05"])
    ST.daily_active_accounts_stream(user_flow_json_stream(spark, folder, 1), log, ck,
                                    available_now=True).awaitTermination()
    want = duckdb_rows(sf001, G.DAILY_ACTIVE_ACCOUNTS_SQL.replace(
        "FROM user_flow", "FROM user_flow WHERE file_name LIKE 'game_z_node00_s101_UserFlow_2024-0%'"))
    assert log.table.batches(spark).count() == 3
    assert_same_rows(log.current(spark), want)


def test_running_count_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    folder = str(tmp_path / "land")
    parts = split_table(os.path.join(sf001, "word_messages.parquet"), WORD_PARTS)
    write_landing(folder, parts[:1])
    log = UpdateLog(str(tmp_path / "log"), ["word"])
    ck = str(tmp_path / "ck")
    ST.running_word_count(message_stream(spark, folder), log, ck, available_now=True).awaitTermination()
    for i, p in enumerate(parts[1:], start=1):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(p, path)
    ST.running_word_count(message_stream(spark, folder), log, ck, available_now=True).awaitTermination()
    want = Counter()
    for p in parts:
        want.update(_tokens(p))
    assert {r.word: r["count"] for r in log.current(spark).collect()} == dict(want)


def test_agent_landing_word_count(spark, tmp_path):
    from flowdeck.streaming.counts import landing_word_count
    folder = tmp_path / "agent"
    folder.mkdir()
    start = time.time() - 1000
    for i, text in enumerate(["a b\nb", "c  c\n"]):
        path = folder / f"events-{i}.log"
        path.write_text(text)
        os.utime(path, (start + i * 10, start + i * 10))
    table = BatchTable(str(tmp_path / "out"))
    landing_word_count(spark, str(folder), table, str(tmp_path / "ck"), available_now=True,
                       max_files_per_trigger=1).awaitTermination()
    got = sorted((r.batch_id, r.word, r["count"]) for r in table.read(spark).collect())
    assert got == [(0, "a", 1), (0, "b", 2), (1, "", 1), (1, "c", 2)]


def test_diamond_spend_watermark_final_days(spark, sf001, tmp_path):
    folder = str(tmp_path / "land")
    write_landing(folder, split_table(os.path.join(sf001, "user_flow.parquet"), ["true"]))
    table = BatchTable(str(tmp_path / "t"))
    ST.diamond_spend_watermarked(flow_stream(spark, folder, sf001), table, str(tmp_path / "ck"),
                                 lateness="2 days", available_now=True).awaitTermination()
    got = {(r.day, r.zone_id): r.amount for r in table.read(spark).collect()}
    # brute force: local days whose end lies at or before the latest action time minus two days
    latest = duckdb_rows(sf001, "SELECT max(CAST(Date AS TIMESTAMP)) FROM user_flow")[0][0]
    spend = duckdb_rows(sf001, f"""
        SELECT day, zone_id, amount FROM ({G.DAILY_DIAMOND_SPEND_SQL})
        WHERE CAST(day AS TIMESTAMP) + INTERVAL 1 DAY <= TIMESTAMP '{latest}' - INTERVAL 2 DAY""")
    assert got and got == {(d, z): a for d, z, a in spend}


def test_update_log_compaction(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ["word"])
    def rows(pairs):
        return spark.createDataFrame(pairs, "word string, count bigint")
    log.write(rows([("a", 1), ("b", 1)]), 0)
    log.write(rows([("a", 3)]), 1)
    assert log.compact(spark) == 1
    log.write(rows([("b", 5), ("c", 1)]), 2)
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 3), ("b", 5), ("c", 1)]
    assert log.compact(spark) == 2
    assert log.compact(spark) == 2
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 3), ("b", 5), ("c", 1)]


@pytest.mark.parametrize("horizon", [None, "3650 days"])
def test_deduplication_drops_copies(spark, sf001, tmp_path, horizon):
    folder = str(tmp_path / "land")
    # the last file repeats messages of the earlier ones, with their original broker times
    write_landing(folder, split_table(os.path.join(sf001, "access_messages.parquet"), ACCESS_PARTS))
    table = BatchTable(str(tmp_path / "t"))

    def handle(batch, batch_id):
        table.write(batch.select("topic", "partition", "offset"), batch_id)

    from flowdeck.streaming.runner import per_batch
    query = per_batch(ST.unique_messages(message_stream(spark, folder), horizon), handle,
                      str(tmp_path / "ck"), available_now=True)
    query.awaitTermination()
    got = sorted(tuple(r) for r in table.read(spark).select("topic", "partition", "offset").collect())
    want = sorted(duckdb_rows(sf001, 'SELECT DISTINCT topic, partition, "offset" FROM access_messages'))
    assert got == want


def test_seen_offsets_are_kept_as_ranges():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    import pandas as pd
    state, base = State(), 3 * ST.OFFSET_BLOCK

    def batch(*parts):
        rows = [pd.DataFrame({"offset": [base + each for each in part], "_block": 3}) for part in parts]
        return [(each - base).tolist() for part in ST._unseen((), iter(rows), state) for each in [part["offset"]]]

    assert batch([0, 1, 1], [2, 0, 9]) == [[0, 1], [2, 9]]
    assert state.get == ("0-2,9-9",)
    assert batch([9, 3, 2], [65535]) == [[3], [65535]]
    assert batch([*range(65536)])[0] == [*range(4, 9), *range(10, 65535)]
    assert state.get == ("0-65535",)


def test_kafka_starting_offsets_from_seeds():
    import json
    from flowdeck.sources.streams import starting_offsets_json
    seeds = [("word_lines", 0, 57), ("word_lines", 1, 1012), ("devices", 2, 15)]
    got = json.loads(starting_offsets_json(seeds, "word_lines", [0, 1, 2]))
    assert got == {"word_lines": {"0": 57, "1": 1012, "2": -1}}


def test_console_preview_runs(spark, word_landing, tmp_path):
    from flowdeck.functions.columns import message_part
    from flowdeck.sinks.streams import stream_preview
    folder, _ = word_landing
    query = stream_preview(message_part(message_stream(spark, folder), "value"), str(tmp_path / "ck"), rows=3,
                           available_now=True)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0
