"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from flowdeck import schemas

TABLES = ["user_flow", "login_flow", "ip_geo", "geo_answers", "text_lines", "order_lines", "age_lines",
          "word_messages", "user_messages", "device_messages", "json_messages",
          "access_messages", "saved_offsets"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="flowdeck-test-")
    session = (SparkSession.builder.master("local[4]").appName("flowdeck-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01")) if value == value.quantize(Decimal("0.01")) else value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(df, expected: list[tuple]):
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want


def actions(spark, rows):
    """Made-up action-log rows from dicts: columns of the log, and fields of ``UserData`` under their own names.

    The zone is ``zone`` (default s1) and the delivery month ``month`` (default 2024-03).
    """
    user = schemas.USER_DATA.fieldNames()
    own = [name for name in schemas.USER_FLOW.fieldNames() if name != "UserData"]
    return spark.createDataFrame([
        (*(None if name == "Uid" else row.get(name) for name in own), tuple(row.get(name) for name in user),
         f"game_z_1_{row.get('zone', 's1')}_UserFlow_{row.get('month', '2024-03')}.json") for row in rows],
        schemas.USER_FLOW_LANDED)
