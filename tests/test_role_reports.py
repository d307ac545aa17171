"""Reports on what roles do over time, against DuckDB SQL and small worked examples."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from flowdeck.operators.ordered import latest_before
from flowdeck.plans import activity, attribution, churn, networks, reconciliation, restatement, role_paths
from flowdeck.plans.game_reports import daily_active_accounts, daily_diamond_spend, recharge_orders
from flowdeck.plans.raw_logs import reports_from_json_logs
from flowdeck.sinks.tables import FigureTable, ReportTable
from tests.conftest import actions, as_bag, assert_same_rows, duckdb_rows

CASES = [
    (activity.rolling_active_accounts_job, activity.ROLLING_ACTIVE_ACCOUNTS_SQL),
    (attribution.search_signup_attribution_job, attribution.SEARCH_SIGNUP_ATTRIBUTION_SQL),
    (networks.locate_unanswered_ips_job, networks.LOCATE_UNANSWERED_IPS_SQL),
    (reconciliation.recharge_reconciliation_job, reconciliation.RECHARGE_RECONCILIATION_SQL),
    (restatement.restate_late_days_job, restatement.RESTATE_LATE_DAYS_SQL),
    (role_paths.new_role_milestones_job, role_paths.NEW_ROLE_MILESTONES_SQL),
    (role_paths.currency_balance_breaks_job, role_paths.CURRENCY_BALANCE_BREAKS_SQL),
    (role_paths.role_history_job, role_paths.ROLE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sf001, sql))


def rows_of(df):
    return {tuple(row) for row in df.collect()}


def test_latest_before_equals_a_plain_window(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 == 0, F.lit("cold")).alias("k"),
        F.floor(F.col("id") / 300).alias("piece"), "id", F.when(F.hash("id") % 50 == 0, F.col("id")).alias("v"))
    found = latest_before(rows, ["k"], "piece", ["id"], "v")
    last, expected = {}, set()
    for row in rows.orderBy("id").collect():
        expected.add((*row, last.get(row.k)))
        last[row.k] = row.v if row.v is not None else last.get(row.k)
    assert rows_of(found) == expected


def test_a_search_wins_a_role_for_168_hours(spark):
    made = {"Op": "CreateRole", "Date": "2024-03-08 12:00:00"}
    flow = actions(spark, [
        {**made, "Uid": 1, "LastVisitIp": "a"}, {**made, "Uid": 2, "LastVisitIp": "b"}, {**made, "Uid": 3, "LastVisitIp": "c"},
        {**made, "Uid": 4, "LastVisitIp": None}, {**made, "Uid": 4, "LastVisitIp": "d"}, {**made, "Uid": 4, "LastVisitIp": "e"},
        {**made, "Uid": 5}, {**made, "Uid": 1, "Date": "2024-03-09 12:00:00", "LastVisitIp": "c"}, {**made, "Uid": None}])
    visits = [("a", "2024-03-01 12:00:00", "h", "exactly a week"), ("b", "2024-03-01 11:59:59", "h", "a second too early"),
              ("c", "2024-03-08 12:00:00", "z", "same time"), ("c", "2024-03-08 12:00:00", None, "no host"),
              ("c", "2024-03-08 12:00:01", "h", "too late"), ("c", "2024-03-07 12:00:00", "h", "older"),
              ("d", "2024-03-08 00:00:00", "h", "d"), ("d", "2024-03-08 01:00:00", "h", None)]
    access = spark.createDataFrame(visits, "ip string, ts string, search_host string, search_query string") \
        .withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    assert rows_of(attribution.search_signup_attribution(flow, access)) == {
        ("h", "exactly a week", 1), (None, "no host", 1), ("h", "d", 1), (None, None, 2)}


def test_late_rows_correct_their_days_only(spark, tmp_path):
    def order(amount):
        return [("SettleOrder", json.dumps({"Amount": amount}))]

    march = [{"Date": f"2024-03-{day} 10:00:00", "Uid": uid, "Op": "SettleOrder", "Data": order("1.50")}
             for day, uid in (("30", 1), ("31", 1), ("31", 2))]
    late = [{"Date": "2024-03-31 23:59:59", "Uid": 3, "Op": "Use", "month": "2024-04",
             "Data": [("UseDiamond", '{"use": 7}'), ("UseDiamond", '{"give": 7}')]}]
    report = FigureTable(str(tmp_path / "figures"), ["day", "zone_id"])
    report.correct(restatement.figures_of(restatement.day_figures(actions(spark, march)), "before"))

    def files():
        return {os.path.join(at, name) for at, _, names in os.walk(report.path) for name in names if name.startswith("part-")}

    first = files()
    flow = actions(spark, march + late)
    expected = [("2024-03-31", "s1", 1, 2, 3, 3, 3, 0, 7)]
    assert [tuple(row) for row in restatement.restate_late_days(flow, report).collect()] == expected
    second = files()
    assert {path for path in first if "2024-03-30" in path} < second and len(second - first) == 1
    assert [tuple(row) for row in restatement.restate_late_days(flow, report).collect()] == expected
    assert files() == second
    schema = restatement.figures_of(restatement.day_figures(flow), "after").schema
    assert rows_of(report.read(spark, schema)) == {("2024-03-30", "s1", 1, 1.5, 0), ("2024-03-31", "s1", 3, 3, 7)}


def test_activity_is_recorded_bit_by_bit(spark, tmp_path):
    store = ReportTable(str(tmp_path / "activity"))
    for day, uid in (("01", 1), ("01", 2), ("08", 1), ("07", 2), ("08", 1)):  # out of order, and one repeated
        activity.record_activity(actions(spark, [{"Date": f"2024-03-{day} 00:00:00", "Uid": uid}]), store)
    found = {row.day[-2:]: (row.active_7d, row.active_28d) for row in activity.rolling_active_accounts(store.read(spark)).collect()}
    assert found == {**{f"0{day}": (2, 2) for day in range(1, 9)}}
    assert activity.rolling_active_accounts(store.read(spark).limit(0)).count() == 0


def test_returning_roles_keep_their_error(spark, sf001):
    many = spark.range(60_000).select(F.col("id").alias("role"), F.explode(F.expr(
        "CASE WHEN id < 20000 THEN array('2024-03') WHEN id < 50000 THEN array('2024-03', '2024-04') ELSE array('2024-04') END")).alias("month"))
    summaries = many.groupBy("month", F.lit("s1").alias("zone_id")).agg(F.theta_sketch_agg("role", activity.SKETCH_LG_K).alias("roles"))
    april = activity.approx_returning_roles(summaries).where("month = '2024-04'").first()
    for estimate, exact in zip(april[2:], (30_000, 10_000, 20_000)):
        assert abs(estimate - exact) <= 0.05 * 60_000
    exact = {row[:2]: row[2:] for row in duckdb_rows(sf001, activity.RETURNING_ROLES_SQL)}
    for row in activity.approx_returning_roles_job(spark, sf001).collect():
        assert tuple(row[2:]) == exact.pop((row.month, row.zone_id))  # few roles: the sketches are exact
    assert not exact


def test_smallest_known_network_decides(spark):
    known = spark.createDataFrame([("1.2.3.4", "A"), ("1.2.3.4", "A"), ("1.2.3.6", "B"), ("1.2.3.200", "C"), ("1.2.3.201", "B"),
                                   ("1.2.3.99", " "), ("9.9.9.9", "D"), ("1.2.3.07", "E")], "ip string, country string")
    ips = spark.createDataFrame([(ip,) for ip in [
        "1.2.3.5", "1.2.3.7", "1.2.3.99", "1.2.3.202", "1.2.4.4", "1.2.3.4", "256.1.1.1", "1.2.3.5\n", "", None, "1.2.3.5"]], "ip string")
    assert rows_of(networks.locate_unanswered_ips(ips, known)) == {
        ("1.2.3.5", 31, "A"), ("1.2.3.7", 31, "B"), ("1.2.3.99", 25, "A"), ("1.2.3.202", 30, "B"), ("1.2.4.4", None, None)}


def test_milestones_come_in_order(spark):
    def steps(uid, *each):
        return [{"Uid": uid, "Date": f"2024-03-01 00:00:{second:02d}", "Op": op, "Lv": level} for second, op, level in each]

    flow = actions(spark, [
        *steps(1, (1, "CreateRole", 1), (2, "Play", 2), (3, "SettleOrder", 2)) * 2,
        *steps(2, (1, "CreateRole", 1), (1, "Play", 9), (2, "SettleOrder", 1), (3, "Play", 2)),  # paid before levelling
        *steps(3, (1, "CreateRole", 1), (2, "SettleOrder", 2)),  # both in one second
        *steps(4, (1, "CreateRole", None), (2, "Play", 5), (3, "SettleOrder", 5)),
        *steps(5, (1, "CreateRole", 3), (1, "CreateRole", 1), (2, "Play", 2), (9, "SettleOrder", None)),
        *steps(6, (1, "Play", 1), (2, "Play", 2))])
    assert rows_of(role_paths.new_role_milestones(flow)) == {("2024-03", "s1", 5, 4, 2)}


def test_balance_breaks_over_hour_borders(spark):
    def change(at, old, new, uid=1):
        return {"Uid": uid, "Date": f"2024-03-01 {at}", "Data": [("GiveGold", json.dumps({"old": old, "new": new}))]}

    flow = actions(spark, [
        change("10:59:59", 0, 5), change("12:00:00", 5, 8), change("12:00:00", 5, 8), change("12:00:01", 7, 9),
        change("13:00:00", 11, 12), change("13:00:00", 9, 11), change("13:00:01", 11, 3), change("14:00:00", 4, 4),
        change("10:00:00", 77, 78, uid=2), {"Uid": 1, "Date": "2024-03-01 13:30:00", "Data": [("GiveGold", '{"new": 4}')]}])
    assert rows_of(role_paths.currency_balance_breaks(flow)) == {
        ("s1", 1, "Gold", "2024-03-01 12:00:01", 7, 9, "2024-03-01 12:00:00"),
        ("s1", 1, "Gold", "2024-03-01 14:00:00", 4, 4, "2024-03-01 13:00:01")}


def test_history_has_no_gaps(spark):
    def state(at, name, level=0):
        return {"Uid": 1, "Date": f"2024-03-{at}:00:00", "RoleName": name, "VipLv": level, "Account": 5}

    flow = actions(spark, [state("01 10", "a"), state("01 11", "a"), state("03 10", "b"), state("03 10", "a", 1), state("04 10", None, 1),
                           state("05 10", None, 1), state("06 10", "a")])
    spans = role_paths.role_history(flow).orderBy("valid_from").collect()
    assert [(row.role_name, row.vip_lv, row.valid_from.day) for row in spans] == [("a", 0, 1), ("a", 1, 3), (None, 1, 4), ("a", 0, 6)]
    assert [row.valid_to for row in spans] == [*[row.valid_from for row in spans[1:]], None]


def test_reports_from_json_files(spark, sf0001, tmp_path):
    """JSON lines give the same reports as the landed table, with payloads as text or as nested JSON."""
    from flowdeck.sources.user_flow import read_user_flow

    flow = read_user_flow(spark, sf0001)
    for file_name, rows in flow.toPandas().groupby("file_name"):
        with open(tmp_path / file_name, "w") as file:
            for at, row in enumerate(rows.to_dict("records")):
                if row["Date"] is None:
                    file.write("{a deliberately broken line\n")
                    continue
                changes = None if row["Data"] is None else [
                    {"Type": each["Type"], "Data": json.loads(each["Data"]) if at % 2 else each["Data"]} for each in row["Data"]]
                user = None if row["UserData"] is None else row["UserData"].asDict()
                file.write(json.dumps({"Date": row["Date"], "Op": row["Op"], "Data": changes, "UserData": user}) + "\n")
    tables = {name: ReportTable(str(tmp_path / "tables" / name)) for name in (
        "daily_active_accounts", "daily_account_ips", "daily_vip_levels", "recharge_orders", "daily_diamond_spend")}
    totals = reports_from_json_logs(spark, f"{tmp_path}/*.json", tables)
    for name, report in (("daily_active_accounts", daily_active_accounts), ("recharge_orders", recharge_orders),
                         ("daily_diamond_spend", daily_diamond_spend)):
        expected = as_bag(tuple(row) for row in report(flow).collect())
        assert as_bag(tuple(row) for row in tables[name].read(spark).collect()) == expected
        assert totals.where(F.col("report") == name).agg(F.sum("report_rows")).first()[0] == len(expected)


def test_churn_risks_are_learned_from_the_past(spark, sf001):
    quality = churn.churn_quality(churn.churn_risk_job(spark, sf001))
    assert quality["roles"] > 50 and quality["error"] < 0.95 * quality["usual_error"]


def test_habits_end_at_the_cut(spark):
    flow = actions(spark, [{"Uid": uid, "Date": date} for uid, date in [
        (1, "2024-03-29 00:00:00"), (2, "2024-03-28 23:59:59"), (2, "2024-03-29 00:00:00"), (3, "2024-03-01 00:00:00"),
        (4, "2024-02-29 23:59:59"), (5, "2024-03-28 23:59:59"), (None, "2024-03-02 00:00:00"), (6, None)]])
    habits = churn.role_habits(flow, "2024-03-29 00:00:00")
    assert {(row.role_id, row.has_left) for row in habits.collect()} == {(2, False), (3, True), (5, True)}
    assert churn.predict_churn(habits.where("has_left"), churn.learn_churn(habits.where("has_left"))).where("risk = 0.5").count() == 2
