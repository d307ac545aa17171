"""IP dimension refresh and IP-based groupings."""

import pytest

from flowdeck.plans import game_reports as G
from flowdeck.plans import ip_geo as I
from flowdeck.sources.tables import read_table
from flowdeck.sources.user_flow import read_user_flow
from tests.conftest import assert_same_rows, duckdb_rows


def test_unresolved_ips(spark, sf001):
    assert_same_rows(I.unresolved_ips_job(spark, sf001), duckdb_rows(sf001, I.UNRESOLVED_IPS_SQL))


def test_enrich_ips(spark, sf001):
    assert_same_rows(I.enrich_ips_job(spark, sf001), duckdb_rows(sf001, I.ENRICH_IPS_SQL))


@pytest.mark.parametrize("job,sql", [
    (I.active_accounts_by_country_job, I.ACTIVE_ACCOUNTS_BY_COUNTRY_SQL),
    (I.recharge_by_country_job, I.RECHARGE_BY_COUNTRY_SQL),
    (I.first_seen_ips_daily_job, I.FIRST_SEEN_IPS_DAILY_SQL),
    (I.shared_ip_roles_job, I.SHARED_IP_ROLES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_ip_queries(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sf001, sql))


def test_refresh_is_rerunnable(spark, sf001, tmp_path):
    dim = str(tmp_path / "dim")
    read_table(spark, sf001, "ip_geo").write.parquet(dim)
    facts = G.daily_account_ips(read_user_flow(spark, sf001))
    answers = read_table(spark, sf001, "geo_answers")
    first = I.refresh_ip_geo(spark, facts, dim, answers, I.SAMPLE_AFTER_DAY)
    assert_same_rows(first, duckdb_rows(sf001, I.ENRICH_IPS_SQL))
    assert first.count() > 0
    again = I.refresh_ip_geo(spark, facts, dim, answers, I.SAMPLE_AFTER_DAY)
    assert again.count() == 0
    before = read_table(spark, sf001, "ip_geo").count()
    assert spark.read.parquet(dim).count() == before + first.count()
    # an IP whose answers all failed stays unresolved for the next run
    still = I.unresolved_ips(facts, spark.read.parquet(dim), I.SAMPLE_AFTER_DAY)
    failed_only = duckdb_rows(sf001, """
        SELECT data.ip FROM geo_answers GROUP BY 1 HAVING max(CASE WHEN code = 0 THEN 1 ELSE 0 END) = 0""")
    unresolved = {r.ip for r in still.collect()}
    assert any(ip in unresolved for (ip,) in failed_only)


def test_refresh_job(spark, sf001):
    rows = I.refresh_ip_geo_job(spark, sf001)
    assert_same_rows(rows, duckdb_rows(sf001, I.ENRICH_IPS_SQL))


def _components_brute_force(folder):
    edges = duckdb_rows(folder, """
        SELECT DISTINCT UserData.Uid, UserData.LastVisitIp FROM user_flow
        WHERE UserData.Uid IS NOT NULL AND UserData.LastVisitIp IS NOT NULL AND UserData.LastVisitIp <> ''""")
    roles = [r[0] for r in duckdb_rows(folder, "SELECT DISTINCT UserData.Uid FROM user_flow WHERE UserData.Uid IS NOT NULL")]
    parent = {r: r for r in roles}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_role = {}
    for role, ip in edges:
        if ip in first_role:
            a, b = find(role), find(first_role[ip])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_role[ip] = role
    groups = {}
    for r in roles:
        groups.setdefault(find(r), []).append(r)
    out = []
    for members in groups.values():
        for r in members:
            out.append((r, min(members), len(members)))
    return out


def test_linked_role_groups(spark, sf001):
    assert_same_rows(I.linked_role_groups_job(spark, sf001), _components_brute_force(sf001))


def test_components_on_built_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 5, 6, 7]], "node bigint")
    # a chain 5-4-3 through two hubs, a pair 1-7, and 2 and 6 alone ('' hubs are not links)
    links = spark.createDataFrame([(5, "a"), (4, "a"), (4, "b"), (3, "b"), (1, "c"), (7, "c"), (7, "c"), (2, "d")],
                                  "node bigint, hub string")
    from flowdeck.operators.graph import connected_components
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, links).collect()}
    assert got == {1: (1, 2), 7: (1, 2), 3: (3, 3), 4: (3, 3), 5: (3, 3), 2: (2, 1), 6: (6, 1)}


def test_components_on_long_chain(spark):
    from flowdeck.operators.graph import connected_components
    n = 40
    # nodes numbered against the chain order, so labels must travel the whole path
    order = [(i * 17) % n for i in range(n)]
    nodes = spark.createDataFrame([(i,) for i in range(n)] + [(100,)], "node bigint")
    links = spark.createDataFrame([(order[i], f"h{i}") for i in range(n - 1)] +
                                  [(order[i + 1], f"h{i}") for i in range(n - 1)], "node bigint, hub string")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, links).collect()}
    assert got == {**{i: (0, n) for i in range(n)}, 100: (100, 1)}
