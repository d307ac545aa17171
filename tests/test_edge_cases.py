"""Hand-built inputs for the cases the sample tables do not exercise.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import Row

from flowdeck import schemas
from flowdeck.plans import game_reports as G
from flowdeck.plans import ip_geo as I
from flowdeck.plans import text_jobs as TJ
from flowdeck.sinks.tables import ReportTable, write_jdbc
from flowdeck.sources.jdbc import read_jdbc
from flowdeck.sources.user_flow import read_user_flow_json


def flow(spark, rows):
    """Action rows from dicts: Date, Op, Data (list of (Type, payload)), uid, ip, vip, platform, account, file."""
    out = []
    for r in rows:
        data = r.get("Data")
        user = None if r.get("no_user") else Row(
            Account=r.get("account"), Channel=None, CreateTime=None, DeviceNum=None, Diamond=None, Gold=None,
            Grain=None, LastVisitIp=r.get("ip"), Lv=None, Platform=r.get("platform"), RoleName=None,
            SubChannel=None, Uid=r.get("uid"), VipLv=r.get("vip"))
        out.append(Row(Date=r.get("Date"), Time=None, Op=r.get("Op"), Param=None, Uid=r.get("uid"), Types=None,
                       Data=None if data is None else [Row(Type=t, Data=p) for t, p in data],
                       UserData=user, file_name=r.get("file", "game_z_n0_s100_UserFlow_2024-03.json")))
    return spark.createDataFrame(out, schemas.USER_FLOW_LANDED)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_count_keeps_empty_tokens(spark):
    got = {r.word: r["count"] for r in TJ.word_count(lines(spark, ["a  A ", ""])).collect()}
    assert got == {"a": 1, "A": 1, "": 3}


def test_top_values_break_ties_by_text(spark):
    rows = [f"0\t1\t2\t3\t4\t{v}" for v in ["f", "b", "e", "a", "d", "c"]] + ["short\tline"]
    top, skipped = TJ.top_field_values(lines(spark, rows))
    assert [(r.rank, r.value, r["count"]) for r in top.orderBy("rank").collect()] == \
        [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (5, "e", 1)]
    assert skipped.first()[0] == 1


def test_field_stats(spark):
    got = TJ.field_stats(lines(spark, ["x 1", "y 2", "z NA", "lonely"])).first()
    assert (got.total, got["count"], got.mean, got.skipped) == (3, 2, 1.5, 2)
    empty = TJ.field_stats(lines(spark, [])).first()
    assert (empty.total, empty["count"], empty.mean) == (None, 0, None)


def test_strict_field_fails_on_short_line(spark):
    from flowdeck.functions import columns as C
    df = lines(spark, ["a b", "a"]).select(C.field_at("value", " ", 1, strict=True))
    with pytest.raises(Exception):
        df.collect()


def test_user_flow_json_payloads_read_as_text(spark, tmp_path):
    records = [
        {"Date": "2024-03-01 10:00:00", "Op": "RecvMail", "Data": [
            {"Type": "MailReward", "Data": {"time": 1, "Time": 1, "attach": {"x": [1, 2]}}},
            {"Type": "Talk", "Data": []}, {"Type": "Note", "Data": "plain"}],
         "UserData": {"Uid": 7, "LastVisitIp": "1.2.3.4"}},
        {"Date": "2024-03-01 10:00:01", "Op": "BuyChest", "Data": [{"Type": "UseDiamond", "Data": {"use": 5}}],
         "UserData": {"Uid": 8}},
    ]
    path = tmp_path / "game_z_n0_s104_UserFlow_2024-03.json"
    path.write_text("\n".join(json.dumps(r) for r in records) + "\n{broken\n")
    df = read_user_flow_json(spark, str(tmp_path))
    rows = df.collect()
    assert len(rows) == 3
    payloads = [c.Data for r in rows if r.Data for c in r.Data]
    assert json.loads(payloads[0]) == {"time": 1, "Time": 1, "attach": {"x": [1, 2]}}
    assert payloads[1] == "[]" and payloads[2] == "plain"
    assert {r.file_name for r in rows} == {path.name}
    assert G.daily_active_accounts(df).where("day = '2024-03-01'").first().zone_id == "s104"
    broken = [r for r in rows if r.Date is None]
    assert len(broken) == 1 and broken[0].file_name == path.name


def test_active_accounts_cases(spark):
    df = flow(spark, [
        {"Date": "2024-03-01 01:00:00", "uid": 1, "account": 9},
        {"Date": "2024-03-01 02:00:00", "uid": 2, "account": 9},
        {"Date": "2024-03-02 01:00:00", "uid": None},
        {"Date": "2024-03-02 02:00:00", "no_user": True},
        {"Date": "2024-03-03 01:00:00", "uid": 5, "file": "game_z_n0_s100_UserFlow_2024-03.json"},
        {"Date": "2024-03-03 01:00:00", "uid": 5, "file": "game_z_n0_s101_UserFlow_2024-03.json"},
        {"Date": None, "file": "game_z_n0_s100_UserFlow_2024-03.json"},
    ])
    got = {(r.day, r.zone_id): r.active_accounts for r in G.daily_active_accounts(df).collect()}
    assert got == {("2024-03-01", "s100"): 2, ("2024-03-02", "s100"): 0, ("2024-03-03", "s100"): 1,
                   ("2024-03-03", "s101"): 1, (None, "s100"): 0}


def test_account_ips_and_vip_levels(spark):
    df = flow(spark, [{"Date": "2024-03-01 0%d:00:00" % i, "uid": 1, "ip": ip, "vip": vip}
                      for i, (ip, vip) in enumerate([("a", 0), ("a", 0), ("b", 1), (None, 1), ("", 1)])])
    assert sorted(r.ip for r in G.daily_account_ips(df).collect()) == ["", "a", "b"]
    assert sorted(r.vip_lv for r in G.daily_vip_levels(df).collect()) == [0, 1]


def test_recharge_amounts(spark):
    order = {"Date": "2024-03-01 01:00:00", "Op": "SettleOrder", "uid": 1, "platform": 2, "Data": [
        ("SettleOrder", '{"OrderId": "o1", "Amount": "6.00"}'), ("GiveDiamond", '{"Amount": "0.10"}'),
        ("SettleOrder", '{"OrderId": "o2"}'), ("Other", "[]"), ("SettleOrder", '{"Amount": 1.5e0}')]}
    df = flow(spark, [order, order, {"Date": "2024-03-01 02:00:00", "Op": "SettleOrder", "uid": 2, "Data": None},
                      {"Date": "2024-03-01 03:00:00", "Op": "settleorder", "uid": 3, "Data": []}])
    got = sorted((r.account, r.amount, r.platform) for r in G.recharge_orders(df).collect())
    assert got == [(1, Decimal("7.60"), 2), (1, Decimal("7.60"), 2), (2, Decimal("0.00"), None)]


def test_diamond_spend(spark):
    df = flow(spark, [
        {"Date": "2024-03-01 01:00:00", "Op": "BuyChest", "uid": 1, "Data": [
            ("UseDiamond", '{"old": 20, "new": 10, "use": 10}'), ("UseDiamond", '{"use": 5}'),
            ("UseGold", '{"use": 99}'), ("UseDiamond", '{"give": 7}')]},
        {"Date": "2024-03-02 01:00:00", "Op": "BuyChest", "uid": 1, "Data": [("UseDiamond", '{"give": 7}')]},
    ])
    assert [(r.day, r.amount) for r in G.daily_diamond_spend(df).collect()] == [("2024-03-01", 15)]
    skips = {r.day: r.skipped for r in G.daily_diamond_spend_with_skips(df).collect()}
    assert skips == {"2024-03-01": 1, "2024-03-02": 1}


def test_unresolved_ips_cases(spark):
    df = flow(spark, [{"Date": "2024-04-01 10:00:00", "uid": 1, "ip": "9.9.9.1"},
                      {"Date": "2024-04-02 10:00:00", "uid": 1, "ip": "9.9.9.2"},
                      {"Date": "2024-04-02 10:00:00", "uid": 2, "ip": "9.9.9.3"}])
    dim = spark.createDataFrame([(None,) + ("x",) * 12, ("9.9.9.3",) + ("y",) * 12], schemas.GEO_DIM)
    got = [r.ip for r in I.unresolved_ips(G.daily_account_ips(df), dim, "2024-04-01").collect()]
    assert got == ["9.9.9.2"]


def test_report_table_round_trip_over_jdbc(spark):
    url = "jdbc:derby:memory:flowdeck_reports;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    # a null, a quote and Chinese text must come back unchanged
    rows = spark.createDataFrame([("2024-03-01", "s100", "1.2.3.4", 1), ("2024-03-01", None, "it's", 2),
                                  ("2024-03-02", "区服", "", None)],
                                 "day string, zone_id string, ip string, account bigint")
    table = ReportTable(jdbc_url=url, jdbc_table="IP_REPORT", properties=props)
    table.append(rows)
    table.append(rows)
    back = read_jdbc(spark, url, "IP_REPORT", props, push_down_predicate=False)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect() * 2), key=str)


def test_jdbc_renamed_columns(spark):
    url = "jdbc:derby:memory:flowdeck_names;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame([("2024-03-01", "s100", 3)], "day string, zone_id string, active_accounts bigint")
    write_jdbc(df, url, "DP_ACCOUNT_DATA", props, columns={"day": "DT_IP", "zone_id": "ZONE_ID",
                                                            "active_accounts": "COUNT"})
    back = read_jdbc(spark, url, "DP_ACCOUNT_DATA", props, push_down_predicate=False)
    assert back.columns == ["DT_IP", "ZONE_ID", "COUNT"]
    assert tuple(back.first()) == ("2024-03-01", "s100", 3)


def batch_database(spark, name, columns):
    """An empty table ``COUNTS`` with ``columns`` and those that tell query and batch, as a deployment would make it."""
    url = f"jdbc:derby:memory:{name};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    write_jdbc(spark.createDataFrame([], f"{columns}, query_id string, batch_id bigint"), url, "COUNTS",
               {**props, "createTableColumnTypes": "query_id VARCHAR(64)"})
    return url, props


def test_jdbc_batch_writer_replaces_only_its_own_batch(spark):
    from flowdeck.sinks.streams import jdbc_batch_writer

    url, props = batch_database(spark, "flowdeck_stream", "occupation string, num bigint")
    first = spark.createDataFrame([("chef", 2), ("clerk", 1)], "occupation string, num bigint")
    handle = jdbc_batch_writer(url, "COUNTS", props, query="it's one")
    handle(first.limit(1), 0)
    handle(first, 0)
    handle(spark.createDataFrame([("chef", 5)], "occupation string, num bigint"), 1)
    jdbc_batch_writer(url, "COUNTS", props, query="other")(first.limit(1), 0)
    back = sorted(tuple(r) for r in read_jdbc(spark, url, "COUNTS", props, push_down_predicate=False).collect())
    assert back == [("chef", 2, "it's one", 0), ("chef", 2, "other", 0), ("chef", 5, "it's one", 1),
                    ("clerk", 1, "it's one", 0)]
    with pytest.raises(ValueError, match="name the query"):
        jdbc_batch_writer(url, "COUNTS", props)(first, 0)


def test_occupation_counts_reach_a_database(spark, sf0001, tmp_path):
    from flowdeck.sources.streams import table_stream
    from flowdeck.sources.tables import read_table
    from flowdeck.streaming.counts import batch_occupation_counts_with_offsets, count_to_database

    expected = batch_occupation_counts_with_offsets(read_table(spark, sf0001, "user_messages"))
    url, props = batch_database(spark, "flowdeck_counts", ", ".join(f"{c} {t}" for c, t in expected.dtypes))
    # Two checkpoints are two queries: both have a batch 0, and both keep their rows.
    for checkpoint in ("one", "two", "two"):
        count_to_database(table_stream(spark, sf0001, "user_messages"), batch_occupation_counts_with_offsets, url,
                          "COUNTS", str(tmp_path / checkpoint), props, available_now=True).awaitTermination()
    back = read_jdbc(spark, url, "COUNTS", props, push_down_predicate=False)
    rows = sorted(tuple(row) for row in back.collect())
    queries = {row[-2] for row in rows}
    assert len(queries) == 2
    assert rows == sorted((*row, query, 0) for row in expected.collect() for query in queries)


def test_envelope_field(spark):
    from flowdeck.functions import columns as C
    df = spark.createDataFrame([('{"message": "ts\\u00021\\u0001sn\\u0002SN9"}',), ("{'message': 'ts=1'}",),
                                ('{"message": 5}',)], "line string")
    assert [r[0] for r in df.select(C.envelope_field("line", 1)).collect()] == ["SN9", None, None]


def test_named_aggregates_and_sql(spark):
    from flowdeck.operators import aggregate as A
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v bigint")
    assert {r.k: r["count"] for r in A.count_by(df, "k").collect()} == {"a": 2, None: 1}
    assert tuple(A.global_stats(df, "v").first()) == (6, 3, 2.0)
    assert A.sql_over_frames(spark, "SELECT count(*) FROM {t} WHERE k = 'a'", t=df).first()[0] == 2


def test_projection_operators(spark):
    from flowdeck.operators import projection as P
    df = flow(spark, [{"Date": "2024-03-01 01:00:00", "Op": "BuyChest", "uid": 1, "ip": "",
                       "Data": [("UseDiamond", '{"use": 1}'), ("AddProp", '{"id": 2}')]},
                      {"Date": "2024-03-02 01:00:00", "Op": "Chat", "uid": 2, "Data": []}])
    assert [tuple(r) for r in P.project_nested(df, account="UserData.Uid").collect()] == [(1,), (2,)]
    assert P.explode_changes(df.select("Op", "Data")).count() == 2
    assert P.filter_after(df.withColumn("day", df.Date.substr(1, 10)), "day", "2024-03-01").count() == 1
    assert P.filter_not_null(df.select("UserData.LastVisitIp"), "LastVisitIp").count() == 1
    assert P.filter_equals(df, "Op", "buychest").count() == 0
    payloads = P.project_array_field(df, "Data.Data", "payloads").first().payloads
    assert payloads == ['{"use": 1}', '{"id": 2}']


def test_report_table_keeps_runs_apart(spark, tmp_path):
    table = ReportTable(path=str(tmp_path / "report"))
    first = table.append(spark.createDataFrame([("2024-03-01", 1)], "day string, n bigint"))
    second = table.append(spark.createDataFrame([("2024-03-02", 2, "x")], "day string, n bigint, extra string"))
    assert [tuple(r) for r in first.collect()] == [("2024-03-01", 1)]
    assert [tuple(r) for r in second.collect()] == [("2024-03-02", 2, "x")]


def test_partitioned_jdbc_read(spark):
    url = "jdbc:derby:memory:flowdeck_ranges;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = spark.range(0, 1000).selectExpr("id AS account", "CAST(id % 7 AS STRING) AS zone")
    write_jdbc(rows, url, "ROLES", props)
    back = read_jdbc(spark, url, "ROLES", props, partition_column="account", lower_bound=0, upper_bound=1000,
                     num_partitions=4, push_down_predicate=False)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.account for r in back.collect()) == list(range(1000))


def test_concurrent_report_appends(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor
    table = ReportTable(path=str(tmp_path / "shared"))

    def append(i):
        return table.append(spark.range(i * 100, i * 100 + 100).withColumnRenamed("id", "n")).count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(pool.map(append, range(4))) == [100] * 4
    assert sorted(r.n for r in spark.read.parquet(str(tmp_path / "shared")).collect()) == list(range(400))
