"""Churn, lifetime value and roles online against DuckDB SQL and worked examples."""

from __future__ import annotations

import pytest

from flowdeck import schemas
from flowdeck.plans import players as P
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [(P.churned_roles_job, P.CHURNED_ROLES_SQL), (P.lifetime_value_curve_job, P.LIFETIME_VALUE_CURVE_SQL),
         (P.hourly_online_roles_job, P.HOURLY_ONLINE_ROLES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sf001, sql))


def actions(spark, rows):
    """Made-up actions: (Date, Uid, CreateTime, changes) in zone s1."""
    user = schemas.USER_DATA.fieldNames()
    return spark.createDataFrame(
        [(date, None, None, None, None, None, changes,
          tuple({"Uid": uid, "CreateTime": created}.get(name) for name in user), "game_z_1_s1_UserFlow_2024-03.json")
         for date, uid, created, changes in rows], schemas.USER_FLOW_LANDED)


def test_exactly_seven_idle_days_is_not_churned(spark):
    # 1709222400 is 2024-03-01 00:00 in UTC+8, still February in UTC.
    flow = actions(spark, [("2024-03-02 00:00:00", 1, 1709222400, None), ("2024-03-01 23:59:59", 2, 1709222399, None),
                           ("2024-03-09 00:00:00", 3, None, None)])
    assert {tuple(row) for row in P.churned_roles(flow).collect()} == {
        ("s1", "2024-03", 1, 0), ("s1", "2024-02", 1, 1), ("s1", None, 1, 0)}


def test_online_from_login_up_to_logout(spark):
    hour = 1709222400

    def change(kind, second):
        return [(kind, f'{{"Time": {hour + second}}}')]

    flow = actions(spark, [("x", role, None, change(kind, second)) for role, kind, second in [
        (1, "UserLogin", 10), (1, "UserLogout", 20), (1, "UserLogin", 20), (1, "UserLogout", 3600),
        (2, "UserLogin", 20), (2, "UserLogin", 30), (2, "UserLogout", 3601), (3, "UserLogin", 40)]])
    assert [(row.hour.hour, row.roles, row.peak_roles) for row in P.hourly_online_roles(flow).orderBy("hour").collect()] \
        == [(0, 2, 2), (1, 1, 1)]
