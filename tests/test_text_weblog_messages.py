"""Text jobs, the access-log table and reports, and message-topic reports."""

import pytest
from flowdeck.plans import text_jobs as TJ
from tests.conftest import assert_same_rows, duckdb_rows


def test_word_count_saves_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "wc")
    counts = TJ.word_count_job(spark, sf001, out)
    assert_same_rows(counts, duckdb_rows(sf001, TJ.WORD_COUNT_SQL))
    lines = {r.value for r in spark.read.text(out).collect()}
    assert lines == {f"{r.word}:{r['count']}" for r in counts.collect()}
    with pytest.raises(Exception):
        TJ.word_count_job(spark, sf001, out)
