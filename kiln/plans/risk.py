"""Account-risk jobs over ``accounts``, ``ledger`` and ``account_flags``.

Ingest and validation of the ledger, per-account flows, channel counts, column profiles,
time parts, category codes and the wide per-account feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import times
from kiln.operators.aggregates import conditional_sum
from kiln.operators.encoders import apply_codes, categorical_long, downcast_report, sorted_codes
from kiln.operators.profile import profile_columns, unpivot_numeric
from kiln.sources.ingest import dataset_tag, ingest, split_valid, write_table
from kiln.session import checkpoint_root, output_dir
from kiln.sources.tables import read_table
from kiln.sources.versions import publish, read_version

PROFILED_COLUMNS = ["amount", "balance", "counterparty_name_len"]
CODED_COLUMNS = ["channel", "summary_code", "counterparty_bank"]
# Columns with about as many values as rows, whose codes are profiled but not published.
MANY_VALUED_COLUMNS = ["counterparty", "txn_date", "txn_time"]
# Categories held in one row while a zero-filled (account x category) grid is built.
CATEGORIES_PER_ROW = 1_000

LEDGER_COLUMNS = [
    "txn_id", "account_id", "counterparty", "direction", "amount", "balance", "counterparty_bank",
    "txn_date", "txn_second", "channel", "summary_code", "counterparty_name_len",
]


# ---------------------------------------------------------------- building blocks

def validate_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean distinct rows with txn_second, quarantined rows with a reason)."""
    second = times.clock_seconds("txn_time")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("amount is null"))
        .when(F.col("txn_time").isNull(), F.lit("txn_time is null"))
        .when(second.isNull(), F.lit("txn_time is not HH:MM:SS within 00:00:00-23:59:59"))
    )
    valid, bad = split_valid(ledger, reason)
    clean = valid.dropDuplicates().withColumn("txn_second", times.clock_seconds("txn_time")).select(*LEDGER_COLUMNS)
    return clean, bad


def flow_totals(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inflow (direction 1) and outflow (direction 0) totals per account, their ratio and difference."""
    d, amt = F.col("direction"), F.col("amount")
    flows = ledger.groupBy("account_id").agg(
        conditional_sum(d == 1, amt).alias("inflow_total"),
        conditional_sum(d == 0, amt).alias("outflow_total"),
    )
    out = accounts.select("account_id").join(flows, "account_id", "left")
    i, o = F.col("inflow_total"), F.col("outflow_total")
    return out.select(
        "account_id", "inflow_total", "outflow_total",
        F.when(o != 0, i / o).alias("flow_ratio"),
        (i - o).alias("flow_diff"),
    )


def category_counts(events: DataFrame, key: str, col: str) -> DataFrame:
    """Rows per (key, category) over the whole category domain, 0 where the key never used it.

    Counts are a two-key aggregate. For the zero fill the domain is a table of numbered parts, each an
    array of about CATEGORIES_PER_ROW values: every key meets every part, and the arrays are exploded.
    """
    counts = events.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("n_txn"))
    keys = events.select(key).distinct()
    domain = events.where(F.col(col).isNotNull()).select(col).distinct()
    n_parts = domain.count() // CATEGORIES_PER_ROW + 1
    parts = domain.groupBy(F.pmod(F.xxhash64(col), F.lit(n_parts)).alias("_part")).agg(F.collect_list(col).alias("_values"))
    numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_parts - 1).cast("bigint")))
    grid = keys.select(key, numbers.alias("_part")).join(parts, "_part").select(key, F.explode("_values").alias(col))
    return grid.join(counts, [key, col], "left").select(
        key, col, F.coalesce("n_txn", F.lit(0).cast("bigint")).alias("n_txn")
    )


def column_profile(ledger: DataFrame, columns: list[str]) -> DataFrame:
    long = unpivot_numeric(ledger.select("account_id", *columns), ["account_id"], columns)
    return profile_columns(long, ["account_id", "column_name"], rows=ledger)


def code_values(ledger: DataFrame, coded: list[str]) -> DataFrame:
    """(account_id, column_name, value): the sorted codes of the ledger columns ``coded``; times that don't parse have none."""
    timed = ledger.withColumn("txn_time", F.when(times.clock_parts("txn_time")[0].isNotNull(), F.col("txn_time")))
    values = timed.select("account_id", *[F.col(c).cast("string").alias(c) for c in coded]).unpivot("account_id", coded, "column_name", "text")
    codes = sorted_codes(values, value="text")
    return values.join(codes, ["column_name", "text"], "left").select("account_id", "column_name", F.col("code").cast("double").alias("value"))


def code_profile(ledger: DataFrame) -> DataFrame:
    """Column profiles of the ledger's categories, dates and times as sorted codes, and of their time and date parts."""
    h, m, s = times.clock_parts("txn_time")
    by_code = code_values(ledger, ["counterparty", "counterparty_bank", "summary_code", "txn_date", "txn_time"])
    d = F.col("txn_date")
    parts = {"txn_hour": h, "txn_minute": m, "txn_second": s, "txn_month": F.month(d), "txn_day": F.dayofmonth(d), "txn_weekday": times.weekday_monday0(d)}
    by_part = unpivot_numeric(ledger.select("account_id", *[p.alias(c) for c, p in parts.items()]), ["account_id"], list(parts))
    return profile_columns(by_code.unionByName(by_part), ["account_id", "column_name"], rows=ledger)


def flagged_exposure(accounts: DataFrame, ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Money that each account moves to and from other accounts that are flagged; copies of a transaction count once."""
    flagged = flags.where("label = 1").select(F.col("account_id").alias("counterparty"), F.lit(True).alias("_flagged"))
    txns = ledger.select("txn_id", "account_id", "counterparty", "direction", F.coalesce("amount", F.lit(0.0)).alias("amount"))
    exposed = F.col("_flagged").isNotNull() & (F.col("counterparty") != F.col("account_id"))
    flows = (
        txns.dropDuplicates(["txn_id"]).join(flagged, "counterparty", "left").withColumn("_exposed", exposed)
        .groupBy("account_id").agg(
            F.sum(F.when(F.col("_exposed") & (F.col("direction") == 1), F.col("amount")).otherwise(0.0)).alias("flagged_in"),
            F.sum(F.when(F.col("_exposed") & (F.col("direction") == 0), F.col("amount")).otherwise(0.0)).alias("flagged_out"),
            F.count_distinct(F.when(F.col("_exposed"), F.col("counterparty"))).alias("n_flagged_parties"),
            F.sum("amount").alias("_total"),
        )
    )
    return accounts.select("account_id").join(flows, "account_id", "left").select(
        "account_id", F.coalesce("flagged_in", F.lit(0.0)).alias("flagged_in"), F.coalesce("flagged_out", F.lit(0.0)).alias("flagged_out"),
        F.coalesce("n_flagged_parties", F.lit(0).cast("bigint")).alias("n_flagged_parties"),
        F.try_divide(F.col("flagged_in") + F.col("flagged_out"), F.col("_total")).alias("flagged_share"),
    )


def compact(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger with its integers in the narrowest types and one 0/1 column per channel, and the bytes that this saves.

    Channels become columns, so their names are read first. The second table has one row per source column with the bytes
    of its values before and after; many channels can take more than their codes did.
    """
    integers = ["direction", "counterparty_name_len"]
    types = {r.column_name: r.narrow_type or "tinyint" for r in downcast_report(ledger, "ledger", integers).collect()}
    channels = [r.channel for r in ledger.where("channel IS NOT NULL").select("channel").distinct().orderBy("channel").collect()]
    flags = [F.coalesce(F.col("channel") == c, F.lit(False)).cast("tinyint").alias(f"channel_{c}") for c in channels]
    narrow = [F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in ledger.columns if c != "channel"]
    width = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(dict(ledger.dtypes)[c]).alias("type_before"), F.lit(types[c]).alias("type_after"),
                 (F.count(c) * width[dict(ledger.dtypes)[c]]).alias("bytes_before"), (F.count(c) * width[types[c]]).alias("bytes_after"))
        for c in integers
    ]
    rows.append(F.struct(F.lit("channel").alias("column_name"), F.lit("string").alias("type_before"), F.lit(f"{len(channels)} x tinyint").alias("type_after"),
                         F.coalesce(F.sum(F.octet_length("channel")), F.lit(0)).cast("bigint").alias("bytes_before"), (F.count(F.lit(1)) * len(channels)).alias("bytes_after")))
    report = ledger.agg(F.array(*rows).alias("r")).select(F.inline("r"))
    return ledger.select(*narrow, *flags), report.withColumn("bytes_saved", F.col("bytes_before") - F.col("bytes_after"))


def time_parts(ledger: DataFrame) -> DataFrame:
    h, m, s = times.clock_parts("txn_time")
    d = F.col("txn_date")
    return ledger.select(
        "txn_id", h.alias("txn_hour"), m.alias("txn_minute"), s.alias("txn_second"),
        F.month(d).alias("txn_month"), F.dayofmonth(d).alias("txn_day"), times.weekday_monday0(d).alias("txn_weekday"),
    )


def code_table(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    values = categorical_long(ledger, CODED_COLUMNS).unionByName(categorical_long(accounts, ["branch"]))
    return sorted_codes(values).select("column_name", "value", "code")


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n smallest and n largest rows by ``key`` (none twice) with the table's row and column counts."""
    n_rows = df.count()
    n_cols = len(df.columns)
    head = df.orderBy(F.col(key).asc()).limit(n)
    tail = df.orderBy(F.col(key).desc()).limit(n).join(head.select(key), key, "left_anti")
    both = head.withColumn("end", F.lit("head")).unionByName(tail.withColumn("end", F.lit("tail")))
    return both.select(*df.columns, F.lit(n_rows).cast("bigint").alias("n_rows"), F.lit(n_cols).alias("n_cols"), "end")


def spine(accounts: DataFrame, ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Every distinct account id of the three tables with where it occurs and its label."""
    a = accounts.select("account_id").distinct().withColumn("src", F.lit(1))
    l_ = ledger.select("account_id").distinct().withColumn("src", F.lit(2))
    f = flags.select("account_id", "label").withColumn("src", F.lit(4))
    allrows = a.withColumn("label", F.lit(None).cast("int")).unionByName(l_.withColumn("label", F.lit(None).cast("int"))).unionByName(f)
    return allrows.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max((F.col("src") == 1)).alias("in_accounts"),
        F.max((F.col("src") == 2)).alias("in_ledger"),
        F.max((F.col("src") == 4)).alias("in_flags"),
        F.max("label").alias("label"),
    )


def risk_feature_table(accounts: DataFrame, ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """The wide per-account table: static fields, flows, column profiles of raw, time and coded
    columns, channel counts, transaction count and opening-date parts, with the label (null = to score).

    Profiles are computed in long form (one row per account and column) and pivoted over the
    fixed list of profiled columns; ``channel_counts`` holds the counts of all channels in sorted order.
    """
    codes = code_table(ledger, accounts)
    h, m, s = times.clock_parts("txn_time")
    enriched = (
        ledger.withColumn("txn_hour", h).withColumn("txn_minute", m).withColumn("txn_second", s)
        .withColumn("txn_month", F.month("txn_date")).withColumn("txn_day", F.dayofmonth("txn_date"))
        .withColumn("txn_weekday", times.weekday_monday0("txn_date"))
    )
    for c in CODED_COLUMNS:
        enriched = apply_codes(enriched, codes, c, f"{c}_code")
    profiled = PROFILED_COLUMNS + ["direction", "txn_hour", "txn_minute", "txn_second", "txn_month", "txn_day",
                                   "txn_weekday"] + [f"{c}_code" for c in CODED_COLUMNS]
    long_codes = code_values(ledger, MANY_VALUED_COLUMNS).withColumn("column_name", F.concat("column_name", F.lit("_code")))
    long = unpivot_numeric(enriched.select("account_id", *profiled), ["account_id"], profiled).unionByName(long_codes)
    profiled = profiled + [f"{c}_code" for c in MANY_VALUED_COLUMNS]
    prof = profile_columns(long, ["account_id", "column_name"], rows=ledger)
    stats = ["mean_value", "std_value", "median_value", "n_distinct", "min_value", "max_value"]
    wide_prof = prof.groupBy("account_id").pivot("column_name", profiled).agg(*[F.first(x).alias(x.split("_")[0]) for x in stats])
    by_channel = F.array_sort(F.collect_list(F.struct("channel", "n_txn")))
    chan = category_counts(ledger.select("account_id", "channel"), "account_id", "channel").groupBy("account_id").agg(
        F.transform(by_channel, lambda c: c["n_txn"]).alias("channel_counts")
    )
    n_channels = ledger.select(F.count_distinct("channel")).first()[0]
    no_channels = F.array_repeat(F.lit(0).cast("bigint"), n_channels)
    count = ledger.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_txn"))
    static = accounts.select(
        "account_id", "gender", "age",
        F.month("open_date").alias("open_month"), F.dayofmonth("open_date").alias("open_day"),
        times.weekday_monday0("open_date").alias("open_weekday"), "branch",
    )
    static = apply_codes(static, codes, "branch", "branch_code").drop("branch")
    flows = flow_totals(accounts, ledger)
    table = (
        static.join(flows, "account_id", "left")
        .join(wide_prof, "account_id", "left")
        .join(chan, "account_id", "left")
        .join(count, "account_id", "left")
        .join(flags.select("account_id", "label"), "account_id", "left")
    )
    return table.withColumn("channel_counts", F.coalesce("channel_counts", no_channels))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def ledger_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate the raw ledger, drop exact repeats, quarantine bad rows and write the clean table."""
    clean, bad = validate_ledger(read_table(spark, data_dir, "ledger"))
    table, _, _ = ingest(spark, "ledger", data_dir, clean, bad, out_root=out_root)
    return table


def account_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow totals per account, their ratio and their difference."""
    return flow_totals(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "ledger"))


def monthly_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow totals of every account up to the end of each month, published as one table version a month and read back.

    The ledger is summed up once by month; every version adds up the months before it.
    """
    ledger, accounts = read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "accounts")
    checkpoint_root(spark)
    monthly = ledger.groupBy("account_id", F.date_format("txn_date", "yyyy-MM").alias("month"), "direction").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    ).checkpoint(eager=True)
    path = output_dir(spark, f"monthly_flows/{dataset_tag(data_dir)}")
    months = [r.month for r in monthly.select("month").distinct().orderBy("month").collect()]
    found = None
    for month in months:
        publish(flow_totals(accounts, monthly.where(F.col("month") <= month)), path, month)
        version = read_version(spark, path, month).select(F.lit(month).alias("version"), "*")
        found = version if found is None else found.unionByName(version)
    return found if months else flow_totals(accounts, ledger).select(F.lit("").alias("version"), "*").where("false")


def account_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per (account, channel), zero-filled over the channel domain."""
    return category_counts(read_table(spark, data_dir, "ledger").select("account_id", "channel"), "account_id", "channel")


def account_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, exact median, distinct count, min and max per account of the numeric ledger columns."""
    return column_profile(read_table(spark, data_dir, "ledger"), PROFILED_COLUMNS)


def account_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of account_column_profile for coded ledger columns and for time and date parts."""
    return code_profile(read_table(spark, data_dir, "ledger"))


def flagged_counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how much of its money moves to and from other accounts that are already flagged."""
    return flagged_exposure(*[read_table(spark, data_dir, t) for t in ("accounts", "ledger", "account_flags")])


def compact_ledger(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the ledger in narrow types with a 0/1 column per channel and report the bytes saved per column."""
    table, report = compact(read_table(spark, data_dir, "ledger"))
    write_table(table, out_root or output_dir(spark, f"compact_ledger/{dataset_tag(data_dir)}"))
    return report


def ledger_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and second of the transaction time and month, day and weekday of its date."""
    return time_parts(read_table(spark, data_dir, "ledger"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-rank integer codes of channel, summary_code, counterparty_bank and branch."""
    return code_table(read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "accounts"))


def integer_downcast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and narrowest integer type of the integer columns of ledger and accounts."""
    ledger = downcast_report(read_table(spark, data_dir, "ledger"), "ledger", ["direction", "counterparty_name_len"])
    accounts = downcast_report(read_table(spark, data_dir, "accounts"), "accounts", ["gender", "age"])
    return ledger.unionByName(accounts)


def account_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-account feature table used to train and score the risk model."""
    return risk_feature_table(
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "account_flags"),
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of ``accounts`` with its first and last five rows by account_id."""
    return preview(read_table(spark, data_dir, "accounts"), "account_id")


def account_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct account ids of accounts, ledger and account_flags with where each occurs."""
    return spine(
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "account_flags"),
    )
