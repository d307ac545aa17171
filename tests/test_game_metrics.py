"""Action-log metrics against DuckDB SQL over the sf0.01 tables."""

import pytest

from flowdeck.plans import game_metrics as M
from flowdeck.sources.user_flow import read_user_flow
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (M.daily_currency_flow, M.DAILY_CURRENCY_FLOW_SQL),
    (M.currency_change_audit, M.CURRENCY_CHANGE_AUDIT_SQL),
    (M.item_flow_daily, M.ITEM_FLOW_DAILY_SQL),
    (M.daily_op_counts, M.DAILY_OP_COUNTS_SQL),
    (M.monthly_active_accounts, M.MONTHLY_ACTIVE_ACCOUNTS_SQL),
    (M.multi_role_accounts, M.MULTI_ROLE_ACCOUNTS_SQL),
    (M.payer_conversion, M.PAYER_CONVERSION_SQL),
    (M.vip_level_changes, M.VIP_LEVEL_CHANGES_SQL),
    (M.daily_recharge_totals, M.DAILY_RECHARGE_TOTALS_SQL),
    (M.recharge_by_platform, M.RECHARGE_BY_PLATFORM_SQL),
    (M.top_diamond_spenders, M.TOP_DIAMOND_SPENDERS_SQL),
    (M.new_roles_daily, M.NEW_ROLES_DAILY_SQL),
    (M.role_retention, M.ROLE_RETENTION_SQL),
    (M.new_role_payer_funnel, M.NEW_ROLE_PAYER_FUNNEL_SQL),
    (M.revenue_per_active_account, M.REVENUE_PER_ACTIVE_ACCOUNT_SQL),
    (M.daily_zone_dashboard, M.DAILY_ZONE_DASHBOARD_SQL),
    (M.role_sessions, M.ROLE_SESSIONS_SQL),
    (M.recharge_by_channel, M.RECHARGE_BY_CHANNEL_SQL),
    (M.role_level_distribution, M.ROLE_LEVEL_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(read_user_flow(spark, sf001)), duckdb_rows(sf001, sql))
