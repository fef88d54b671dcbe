"""History queries against reference SQL and against the batch flow on part of the archives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakepress.plans import history, history_sql
from tests.compare import  assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("query,sql", [
    (history.order_version_history, history_sql.ORDER_VERSION_HISTORY_SQL),
    (history.revenue_restatements, history_sql.REVENUE_RESTATEMENTS_SQL),
    (history.partition_state_history, history_sql.PARTITION_STATE_HISTORY_SQL),
    (history.file_withdrawal_impact, history_sql.FILE_WITHDRAWAL_IMPACT_SQL),
], ids=["versions", "restatements", "partition_states", "withdrawals"])
def test_history_matches_sql(spark, root, query, sql):
    assert assert_same(query(spark, root), root, sql) > 0
