"""The five game reports and the per-second listing against DuckDB SQL."""

import pytest

from flowdeck.plans import game_reports as G
from flowdeck.sources.user_flow import read_user_flow
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (G.daily_active_accounts, G.DAILY_ACTIVE_ACCOUNTS_SQL),
    (G.daily_account_ips, G.DAILY_ACCOUNT_IPS_SQL),
    (G.daily_vip_levels, G.DAILY_VIP_LEVELS_SQL),
    (G.recharge_orders, G.RECHARGE_ORDERS_SQL),
    (G.daily_diamond_spend, G.DAILY_DIAMOND_SPEND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(read_user_flow(spark, sf001)), duckdb_rows(sf001, sql))


def test_changes_at_second(spark, sf001):
    got = G.changes_at_second(read_user_flow(spark, sf001), G.SAMPLE_SECOND)
    assert_same_rows(got, duckdb_rows(sf001, G.CHANGES_AT_SECOND_SQL.format(at=G.SAMPLE_SECOND)))
    assert got.count() > 0
