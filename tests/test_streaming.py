"""Streaming tables equal the batch result, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest

from kiln.streaming import daily_views, payment_balances
from kiln.streaming import streaming_sql as S
from kiln.sources.tables import read_table
from tests.oracle import assert_same, duck_connection, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_views_equal_batch_and_survive_restart(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = daily_views.daily_view_stream(spark, data_dir, root=root)
    assert_same(out, duck_connection(data_dir), S.DAILY_VIEW_STREAM_SQL)
    first = spark_rows(out)
    again = daily_views.daily_view_stream(spark, data_dir, root=root)
    assert spark_rows(again) == first


def test_daily_views_with_several_files_and_late_rows(spark, mid_dir):
    # the table is split into files so that later micro-batches carry rows for earlier days
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    views = read_table(spark, mid_dir, "page_views")
    views.repartition(4).write.parquet(src)
    out = daily_views.run_daily_views(spark, src, views.schema, os.path.join(work, "out"), max_files_per_trigger=1)
    assert_same(out, duck_connection(mid_dir), S.DAILY_VIEW_STREAM_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_balances_equal_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = payment_balances.payment_balance_stream(spark, data_dir, root=root)
    assert_same(out, duck_connection(data_dir), S.PAYMENT_BALANCE_STREAM_SQL)
    again = payment_balances.payment_balance_stream(spark, data_dir, root=root)
    assert spark_rows(again) == spark_rows(out)


def test_streams_without_valid_rows_give_empty_tables(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    views = spark.createDataFrame([("c", "p", "no time")], "cust_wid string, page_id string, acs_tm string")
    views.write.parquet(os.path.join(work, "views"))
    out = daily_views.run_daily_views(spark, os.path.join(work, "views"), views.schema, os.path.join(work, "days"))
    assert out.count() == 0 and out.columns == ["cust_wid", "view_date", "n_views", "n_pages"]
    assert spark.read.parquet(os.path.join(work, "days", "quarantine")).count() == 1
    payments = spark.createDataFrame([], "cust_wid string, trx_amt double, trx_tm string")
    payments.write.parquet(os.path.join(work, "payments"))
    out = payment_balances.run_payment_balances(spark, os.path.join(work, "payments"), payments.schema, os.path.join(work, "sums"))
    assert out.count() == 0 and out.columns == ["cust_wid", "n_trx", "pos_sum", "neg_sum", "last_tm"]
