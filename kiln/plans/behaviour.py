"""Customer-behaviour jobs: browsing and payment features per customer, view-log reshaping,
label split, folds and samples.

Inputs are ``bank_customers``, ``page_views`` and ``payments`` of a data folder. Every job is
a function of ``(spark, data_dir)`` returning a DataFrame; the DataFrame-level building blocks
take and return DataFrames so they can be reused on other logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import times
from kiln.operators.aggregates import conditional_sum, corrected_skew, null_if_zero
from kiln.operators.indexing import global_index
from kiln.operators.windows import event_gaps, gaps_of_small_keys, group_stat, prefix_sums, split_by_size
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

GAP_THRESHOLD_SECONDS = 3600
LATE_DAY = 15


# ---------------------------------------------------------------- building blocks

def parse_views(views: DataFrame, time_col: str = "acs_tm") -> DataFrame:
    """Views with a valid minute timestamp: adds view_date, view_ts (zone-less) and epoch seconds."""
    return (
        views.withColumn("view_date", times.minute_date(time_col))
        .where(F.col("view_date").isNotNull())
        .withColumn("view_ts", times.minute_timestamp(time_col))
        .withColumn("epoch", times.minute_epoch_seconds(time_col))
    )


def view_features(customers: DataFrame, views: DataFrame) -> DataFrame:
    """Fourteen browsing features per customer (customers without views get nulls).

    Views are shuffled once, by customer, with their page and time alone; all statistics are then summed up where the views
    are. Customers with very many views are spread over several tasks instead.
    """
    few, many = split_by_size(views.select("cust_wid", "page_id", "acs_tm"), "cust_wid")
    by_page = [F.col("page_id").asc_nulls_last()]
    timed = lambda v: parse_views(v).select("cust_wid", "page_id", "epoch")
    feats = _view_statistics(gaps_of_small_keys(timed(few), "cust_wid", "epoch", tiebreak=by_page))
    if many is not None:
        feats = feats.unionByName(_view_statistics(event_gaps(timed(many), "cust_wid", "epoch", tiebreak=by_page)))
    return customers.select("cust_wid").join(feats, "cust_wid", "left")


def _view_statistics(g: DataFrame) -> DataFrame:
    """The browsing features of views (cust_wid, page_id, epoch, gap).

    All three aggregates need the gaps, so they read the same shuffled views.
    """
    g = g.withColumn("day", F.dayofmonth(F.date_from_unix_date(F.floor(F.col("epoch") / 86400).cast("int"))))
    gap1h = F.coalesce(F.col("gap") > GAP_THRESHOLD_SECONDS, F.lit(False))
    late = F.col("day") > LATE_DAY
    gaps = g.groupBy("cust_wid").agg(
        F.avg("gap").alias("gap_mean"), F.stddev_samp("gap").alias("gap_std"), corrected_skew("gap").alias("gap_skew")
    )
    pages = (
        g.groupBy("cust_wid", "page_id").agg(F.max(gap1h).alias("gap1h"), F.max(late).alias("late"))
        .where(F.col("page_id").isNotNull())
        .groupBy("cust_wid")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.count_if("gap1h").alias("gap1h_pages"), F.count_if("late").alias("late_pages"))
    )
    days = (
        g.groupBy("cust_wid", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(gap1h).alias("gap1h"), F.max("gap").alias("gap_max"))
        .groupBy("cust_wid")
        .agg(
            F.sum("n").alias("n_views"), F.count(F.lit(1)).alias("n_days"), F.avg("n").alias("day_mean"), F.max("n").alias("day_max"),
            F.stddev_samp("n").alias("day_std"), null_if_zero(F.sum("gap1h")).alias("gap1h_views"),
            F.sum(F.when(late, F.col("n"))).alias("late_views"), F.max("gap_max").alias("gap_max"),
        )
    )
    none = F.lit(0).cast("bigint")
    return days.join(gaps, "cust_wid").join(pages, "cust_wid", "left").select(
        "cust_wid", "n_views", F.coalesce("n_pages", none).alias("n_pages"), "n_days", "day_mean", "day_max", "day_std",
        "gap1h_views", F.when(F.col("gap1h_views").isNotNull(), F.coalesce("gap1h_pages", none)).alias("gap1h_pages"),
        "late_views", F.when(F.col("late_views").isNotNull(), F.coalesce("late_pages", none)).alias("late_pages"),
        "gap_mean", "gap_max", "gap_std", "gap_skew",
    )


def payment_features(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Eleven payment features per customer (customers without payments get nulls).

    Codes and gaps share one shuffle by customer, but for customers with very many payments.
    """
    amt = F.col("trx_amt")
    rows = payments.groupBy("cust_wid").agg(
        F.count(F.lit(1)).alias("n_trx"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("amt_sum"),
        F.avg(amt).alias("amt_mean"),
        F.min(amt).alias("amt_min"),
        F.max(amt).alias("amt_max"),
        F.stddev_samp(amt).alias("amt_std"),
        conditional_sum(amt >= 0, amt).alias("pos_sum"),
        conditional_sum(amt < 0, amt).alias("neg_sum"),
    )
    few, many = split_by_size(payments.select("cust_wid", "trx_cd", "trx_tm"), "cust_wid")
    timed = lambda p: p.select("cust_wid", "trx_cd", times.minute_epoch_seconds("trx_tm").alias("epoch"))
    spread = lambda g: g.groupBy("cust_wid").agg(
        F.count_distinct("trx_cd").alias("n_codes"), F.stddev_samp("gap").alias("gap_std"), corrected_skew("gap").alias("gap_skew")
    )
    found = spread(gaps_of_small_keys(timed(few), "cust_wid", "epoch"))
    if many is not None:
        found = found.unionByName(spread(event_gaps(timed(many), "cust_wid", "epoch")))
    feats = rows.join(found, "cust_wid").select(
        "cust_wid", "n_trx", "n_codes", "amt_sum", "amt_mean", "amt_min", "amt_max", "amt_std", "gap_std", "gap_skew", "pos_sum", "neg_sum"
    )
    return customers.select("cust_wid").join(feats, "cust_wid", "left")


def view_gap_rows(views: DataFrame) -> DataFrame:
    v = parse_views(views.select("cust_wid", "page_id", "acs_tm"))
    return event_gaps(v, "cust_wid", "epoch", out="gap_seconds", tiebreak=[F.col("page_id").asc_nulls_last()]).select("cust_wid", "page_id", "view_ts", "gap_seconds")


def daypart_counts(views: DataFrame) -> DataFrame:
    v = parse_views(views.select("cust_wid", "acs_tm")).withColumn("h", F.hour("view_ts"))
    h = F.col("h")
    return v.groupBy("cust_wid").agg(
        null_if_zero(F.count_if((h >= 21) | (h <= 7))).alias("night_views"),
        null_if_zero(F.count_if(h.between(8, 11))).alias("morning_views"),
        null_if_zero(F.count_if(h.between(12, 14))).alias("noon_views"),
        null_if_zero(F.count_if(h.between(15, 20))).alias("afternoon_views"),
    )


def activity_grid(views: DataFrame) -> DataFrame:
    v = parse_views(views.select("cust_wid", "acs_tm"))
    return v.groupBy(
        "cust_wid",
        F.dayofmonth("view_date").alias("day_of_month"),
        F.hour("view_ts").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_views"))


def page_sequences(views: DataFrame) -> DataFrame:
    """Per customer, page ids ordered by (time, page id), as an array and as a space-joined text.

    The list is assembled per (customer, day) first and the day lists are then concatenated in
    day order, so the sort work of a heavy customer is spread over its days.
    """
    v = parse_views(views.select("cust_wid", "page_id", "acs_tm")).where(F.col("page_id").isNotNull())
    per_day = v.groupBy("cust_wid", "view_date").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("epoch", "page_id"))), lambda s: s["page_id"]
        ).alias("day_pages")
    )
    seq = per_day.groupBy("cust_wid").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("view_date", "day_pages"))), lambda s: s["day_pages"])
        ).alias("pages")
    )
    return seq.select("cust_wid", "pages", F.array_join("pages", " ").alias("page_text"))


def label_split(customers: DataFrame) -> DataFrame:
    label = F.col("label")
    return customers.select(
        "cust_wid",
        F.when(label.isNull(), F.lit(None)).when(label == 0, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("target"),
        F.when(label.isNull(), F.lit("score")).otherwise(F.lit("train")).alias("split"),
    )


def sample_customers(customers: DataFrame, views: DataFrame, n: int = 1000) -> DataFrame:
    """All page views of the ``n`` customers with the smallest md5 of their key (a stable hash sample).

    The n keys come from a top-n (each task keeps n candidates); the sample is then joined
    back with a broadcast whose size is bounded by ``n``.
    """
    chosen = customers.select("cust_wid", F.md5("cust_wid").alias("_h")).orderBy("_h", "cust_wid").limit(n).select("cust_wid")
    return views.join(F.broadcast(chosen), "cust_wid", "left_semi").select("cust_wid", "page_id", "acs_tm")


def day_counts_on_rows(views: DataFrame) -> DataFrame:
    """Each valid view row with day of month and the customer's view count on that day number."""
    v = parse_views(views.select("cust_wid", "page_id", "acs_tm")).withColumn("day", F.dayofmonth("view_date"))
    counts = v.groupBy("cust_wid", "day").agg(F.count(F.lit(1)).alias("day_views"))
    return v.join(counts, ["cust_wid", "day"], "left").select("cust_wid", "page_id", "acs_tm", "day", "day_views")


def first_views(views: DataFrame) -> DataFrame:
    """Earliest view per (customer, calendar day); ties go to the smallest page id, null last."""
    v = parse_views(views.select("cust_wid", "page_id", "acs_tm"))
    best = F.min(F.struct("epoch", F.col("page_id").isNull().alias("_pnull"), "page_id", "view_ts"))
    return v.groupBy("cust_wid", "view_date").agg(best.alias("b")).select(
        "cust_wid", "view_date", F.col("b.view_ts").alias("first_tm"), F.col("b.page_id").alias("page_id")
    )


def visit_minutes(v: DataFrame, max_gap: int = GAP_THRESHOLD_SECONDS) -> DataFrame:
    """(cust_wid, epoch, session_no): the visit that each minute of a customer with parsed views belongs to.

    Visits are numbered over the customer's different minutes, of which there are few however often each was used.
    """
    in_order = Window.partitionBy("cust_wid").orderBy("epoch")
    opens = F.coalesce(F.col("epoch") - F.lag("epoch").over(in_order) > max_gap, F.lit(False)).cast("bigint")
    minutes = v.select("cust_wid", "epoch").distinct().withColumn("_opens", opens)
    return minutes.select("cust_wid", "epoch", F.sum("_opens").over(in_order).alias("session_no"))


def view_visits(views: DataFrame, max_gap: int = GAP_THRESHOLD_SECONDS) -> DataFrame:
    """One row per visit: a run of a customer's views with no more than ``max_gap`` seconds between them."""
    v = parse_views(views.select("cust_wid", "page_id", "acs_tm"))
    return v.join(visit_minutes(v, max_gap), ["cust_wid", "epoch"]).groupBy("cust_wid", "session_no").agg(
        F.min("view_ts").alias("start_ts"), F.max("view_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_views"), F.count_distinct("page_id").alias("n_pages"),
    )


def next_pages(views: DataFrame) -> DataFrame:
    """How often each page is followed by each other one in a visit, views of one minute taken in the order of their ids.

    Views are put in order minute by minute, and the last of a minute is followed by the first of the visit's next minute
    with a page, so that a customer with very many views is not sorted in one task.
    """
    v = parse_views(views.select("cust_wid", "page_id", "acs_tm"))
    paged = v.where(F.col("page_id").isNotNull()).select("cust_wid", "epoch", "page_id")
    firsts = paged.groupBy("cust_wid", "epoch").agg(F.min("page_id").alias("first_page")).join(visit_minutes(v), ["cust_wid", "epoch"])
    later = F.lead("first_page").over(Window.partitionBy("cust_wid", "session_no").orderBy("epoch"))
    same_minute = F.lead("page_id").over(Window.partitionBy("cust_wid", "epoch").orderBy("page_id"))
    moves = paged.withColumn("next_here", same_minute).join(firsts.select("cust_wid", "epoch", later.alias("next_later")), ["cust_wid", "epoch"])
    moves = moves.select("cust_wid", "page_id", F.coalesce("next_here", "next_later").alias("next_page_id")).where("next_page_id IS NOT NULL")
    per_customer = moves.groupBy("page_id", "next_page_id", "cust_wid").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_customer.groupBy("page_id", "next_page_id").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_customers"))
    return group_stat(pairs, ["page_id"], {"all_moves": F.sum("n_moves")}).select(
        "page_id", "next_page_id", "n_moves", "n_customers", (F.col("n_moves") / F.col("all_moves")).alias("move_share")
    )


def distribution_gaps(rows: DataFrame, first: Column, features: list[str]) -> DataFrame:
    """For each feature, how its values differ between the rows where ``first`` holds and all others.

    Returns feature, n_train and n_score (values that are not null in the two groups), their shares of nulls, and max_gap:
    the greatest difference, over all x, between the shares of values that are at most x. Values are rounded to 6 decimals.
    """
    checkpoint_root(rows.sparkSession)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features])).alias("v")
    counted = rows.select(first.cast("long").alias("a"), values).groupBy("v.feature", "v.value").agg(
        F.sum("a").alias("a"), F.sum(1 - F.col("a")).alias("b")
    ).checkpoint(eager=True)
    sums = lambda c: [F.coalesce(F.sum(F.when(c, F.col(g))), F.lit(0)) for g in "ab"]
    n_train, n_score = sums(F.col("value").isNotNull())
    no_train, no_score = sums(F.col("value").isNull())
    totals = counted.groupBy("feature").agg(
        n_train.alias("n_train"), n_score.alias("n_score"), no_train.alias("no_train"), no_score.alias("no_score")
    )
    running = prefix_sums(counted.where("value IS NOT NULL"), ["feature"], ["value"], ["a", "b"]).join(totals, "feature")
    share = lambda g, n: (F.col(f"{g}_before") + F.col(g)) / F.when(F.col(n) > 0, F.col(n))
    gaps = running.groupBy("feature").agg(F.max(F.abs(share("a", "n_train") - share("b", "n_score"))).alias("max_gap"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    null_share = lambda no, n: F.col(no) / F.when(F.col(no) + F.col(n) > 0, F.col(no) + F.col(n))
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_train", "n_score")],
        null_share("no_train", "n_train").alias("null_share_train"), null_share("no_score", "n_score").alias("null_share_score"), "max_gap",
    )


def activity_log(views: DataFrame, payments: DataFrame) -> DataFrame:
    """Views and payments as one log of coded events, with times as they were recorded."""
    return views.select(
        F.lit("view").alias("log"), "cust_wid", F.col("page_id").alias("code"), F.lit(None).cast("double").alias("amount"), F.col("acs_tm").alias("event_tm")
    ).unionByName(payments.select(
        F.lit("payment").alias("log"), "cust_wid", F.col("trx_cd").alias("code"), F.col("trx_amt").alias("amount"), F.col("trx_tm").alias("event_tm")
    ))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def customer_view_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen browsing features per customer of ``bank_customers`` from ``page_views``."""
    return view_features(read_table(spark, data_dir, "bank_customers"), read_table(spark, data_dir, "page_views"))


def customer_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven payment features per customer of ``bank_customers`` from ``payments``."""
    return payment_features(read_table(spark, data_dir, "bank_customers"), read_table(spark, data_dir, "payments"))


def view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid page view with the seconds since the customer's previous view."""
    return view_gap_rows(read_table(spark, data_dir, "page_views"))


def view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each customer: runs of views that are at most an hour apart."""
    return view_visits(read_table(spark, data_dir, "page_views"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, which pages customers open next within a visit, and how often."""
    return next_pages(read_table(spark, data_dir, "page_views"))


def customer_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every browsing and payment feature differs between customers with a label and those to be scored."""
    customers = read_table(spark, data_dir, "bank_customers")
    labelled = customers.select("cust_wid", F.col("label").isNotNull().alias("labelled"))
    found = None
    for source, features in (
        ("views", view_features(customers, read_table(spark, data_dir, "page_views"))),
        ("payments", payment_features(customers, read_table(spark, data_dir, "payments"))),
    ):
        names = [c for c in features.columns if c != "cust_wid"]
        gaps = distribution_gaps(features.join(labelled, "cust_wid"), F.col("labelled"), names).select(F.lit(source).alias("source"), "*")
        found = gaps if found is None else found.unionByName(gaps)
    return found


def daypart_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, views at night (21-7h), morning (8-11h), noon (12-14h) and afternoon (15-20h)."""
    return daypart_counts(read_table(spark, data_dir, "page_views"))


def view_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per (customer, day of month, hour): the table behind an activity scatter plot."""
    return activity_grid(read_table(spark, data_dir, "page_views"))


def view_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the time-ordered page list and its space-joined text."""
    return page_sequences(read_table(spark, data_dir, "page_views"))


def customer_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary target (label != 0) per customer and whether it trains or is scored."""
    return label_split(read_table(spark, data_dir, "bank_customers"))


def customer_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """All views of a stable-hash sample of ``n`` customers."""
    return sample_customers(read_table(spark, data_dir, "bank_customers"), read_table(spark, data_dir, "page_views"), n)


def customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in key order with their 0-based position, computed without a single-task window."""
    return global_index(read_table(spark, data_dir, "bank_customers").select("cust_wid"), ["cust_wid"], out="idx")


def customer_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid view with its day of month and the customer's views on that day number."""
    return day_counts_on_rows(read_table(spark, data_dir, "page_views"))


def first_view_per_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first view of each customer on each calendar day."""
    return first_views(read_table(spark, data_dir, "page_views"))


def page_view_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed view table partitioned by view_date; rows whose acs_tm does not parse go to a quarantine
    with a reason. Repeated rows stay (several views of a page in one minute are real)."""
    from kiln.sources.ingest import ingest, split_valid

    raw = read_table(spark, data_dir, "page_views")
    d = times.minute_date("acs_tm")
    reason = F.when(F.col("acs_tm").isNull(), F.lit("acs_tm is null")).when(d.isNull(), F.lit("acs_tm is not a real yyyy-MM-dd HH:mm time"))
    valid, bad = split_valid(raw, reason)
    clean = valid.select("cust_wid", "page_id", times.minute_timestamp("acs_tm").alias("view_ts"), d.alias("view_date"))
    table, _, _ = ingest(spark, "page_views", data_dir, clean, bad, partition_by=["view_date"], out_root=out_root)
    return table.select("cust_wid", "page_id", "view_ts", "view_date")


def stratified_customer_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled folds of labelled customers keeping each class's share (class = label != 0)."""
    from kiln.operators.models import stratified_folds

    labelled = read_table(spark, data_dir, "bank_customers").where(F.col("label").isNotNull())
    return stratified_folds(labelled, "cust_wid", (F.col("label") != 0).cast("int"), k=k, seed=seed)
