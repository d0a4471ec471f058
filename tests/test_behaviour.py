"""Customer-behaviour jobs against their reference SQL and hand-checked small cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kiln.operators import windows
from kiln.plans import behaviour as B
from kiln.plans import behaviour_sql as S
from tests.oracle import assert_same, duck_connection

CASES = [
    (B.view_sessions, S.VIEW_SESSIONS_SQL),
    (B.page_transitions, S.PAGE_TRANSITIONS_SQL),
    (B.customer_feature_drift, S.CUSTOMER_FEATURE_DRIFT_SQL),
    (B.page_view_ingest, S.PAGE_VIEW_INGEST_SQL),
    (B.customer_view_features, S.CUSTOMER_VIEW_FEATURES_SQL),
    (B.customer_payment_features, S.CUSTOMER_PAYMENT_FEATURES_SQL),
    (B.view_gaps, S.VIEW_GAPS_SQL),
    (B.daypart_view_counts, S.DAYPART_VIEW_COUNTS_SQL),
    (B.view_activity_grid, S.VIEW_ACTIVITY_GRID_SQL),
    (B.view_sequences, S.VIEW_SEQUENCES_SQL),
    (B.customer_label_split, S.CUSTOMER_LABEL_SPLIT_SQL),
    (B.customer_sample, S.CUSTOMER_SAMPLE_SQL),
    (B.customer_index, S.CUSTOMER_INDEX_SQL),
    (B.customer_day_counts, S.CUSTOMER_DAY_COUNTS_SQL),
    (B.first_view_per_customer_day, S.FIRST_VIEW_PER_CUSTOMER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)


def test_gap_and_post_gap_rules(spark):
    customers = spark.createDataFrame([Row(cust_wid="a"), Row(cust_wid="b"), Row(cust_wid="c")])
    views = spark.createDataFrame(
        [
            Row(cust_wid="a", page_id="p1", acs_tm="2024-01-01 00:00"),
            Row(cust_wid="a", page_id="p2", acs_tm="2024-01-01 01:00"),
            Row(cust_wid="a", page_id="p2", acs_tm="2024-01-01 02:01"),
            Row(cust_wid="b", page_id="p1", acs_tm="2024-01-20 10:00"),
            Row(cust_wid="b", page_id=None, acs_tm="2024/01/20 10:00"),  # bad format: dropped
        ]
    )
    got = {r.cust_wid: r for r in B.view_features(customers, views).collect()}
    a = got["a"]
    assert (a.n_views, a.n_pages, a.n_days) == (3, 2, 1)
    assert a.gap1h_views == 1 and a.gap1h_pages == 1 and a.gap_max == 3660
    assert a.late_views is None and a.late_pages is None
    assert got["b"].n_views == 1 and got["b"].gap1h_views is None and got["b"].gap_skew is None
    assert got["c"].n_views is None


def test_stratified_folds_balance_and_seed(spark, mid_dir):
    from pyspark.sql import functions as F

    folds = B.stratified_customer_folds(spark, mid_dir)
    labels = B.read_table(spark, mid_dir, "bank_customers").where("label is not null").select(
        "cust_wid", (F.col("label") != 0).cast("int").alias("cls"))
    sizes = folds.join(labels, "cust_wid").groupBy("cls", "fold").count().groupBy("cls").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.countDistinct("fold").alias("n_folds")).collect()
    assert all(r.spread <= 1 and r.n_folds == 5 for r in sizes)
    assert folds.count() == labels.count()
    same = B.stratified_customer_folds(spark, mid_dir)
    assert folds.exceptAll(same).count() == 0
    other = B.stratified_customer_folds(spark, mid_dir, seed=7)
    assert folds.exceptAll(other).count() > 0


def test_page_view_ingest_counts_add_up(spark, mid_dir):
    from kiln.sources.ingest import dataset_tag
    from kiln.session import output_dir

    table = B.page_view_ingest(spark, mid_dir)
    quarantine = spark.read.parquet(output_dir(spark, f"page_views/{dataset_tag(mid_dir)}") + "/quarantine")
    assert table.count() + quarantine.count() == B.read_table(spark, mid_dir, "page_views").count()
    assert quarantine.where("reason is null").count() == 0


def _events(spark):
    """Made-up views and payments of five customers, some without a page, code or valid time."""
    text = lambda n, k, name: F.when(F.col("id") % k != 0, F.concat(F.lit(name), F.col("id") * 7 % n))
    time = F.date_format(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * F.col("id") * 1_200), "yyyy-MM-dd HH:mm")
    return spark.range(60).select(
        F.concat(F.lit("c"), F.floor(F.sqrt("id") / 2)).alias("cust_wid"), text(5, 11, "p").alias("page_id"), text(4, 9, "t").alias("trx_cd"),
        (F.col("id") * 3.5 - 40).alias("trx_amt"), F.when(F.col("id") % 13 != 0, time).alias("acs_tm"), F.when(F.col("id") % 13 != 0, time).alias("trx_tm"),
    )


def test_views_are_shuffled_once(spark):
    """All statistics of views read the same shuffled rows; the customers are shuffled to meet them."""
    events = _events(spark)
    features = B.view_features(spark.createDataFrame([Row(cust_wid="c1")]), events)
    features.collect()
    plan = features._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 2
