"""Account-risk model: cross-validated boosted trees on the wide account table, an F1-tuned
threshold from out-of-fold scores, and flags for every account without a label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.boosting import Settings, boost
from kiln.operators.metrics import best_threshold, roc_auc
from kiln.operators.models import cross_validate, feature_vector, gbt, raw_values, score_saved, stratified_folds
from kiln.plans.risk import risk_feature_table
from kiln.session import output_dir
from kiln.sources.files import write_csv
from kiln.sources.ingest import dataset_tag, write_table
from kiln.sources.tables import read_table


def account_training_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    table = risk_feature_table(
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "account_flags")
    )
    names = [c for c in table.columns if c not in ("account_id", "label", "channel_counts")]
    return feature_vector(table, names, ["channel_counts"]), names


def flag_unlabelled_accounts(spark: SparkSession, data_dir: str, k: int = 5, params: dict | None = None,
                             mode: str = "train") -> DataFrame:
    """Train on flagged accounts with stratified folds, pick the F1-best threshold on out-of-fold
    scores, and flag every account without a label (score = mean of the fold models).

    Writes out-of-fold scores, per-fold AUC and F1, the model manifest and a headed CSV of
    account_id and black_flag. ``mode="infer"`` scores from the saved models and threshold.
    """
    table, names = account_training_table(spark, data_dir)
    root = output_dir(spark, f"account_flags/{dataset_tag(data_dir)}")
    keyed = table.select("account_id", "label", "features")
    if mode == "infer":
        manifest = spark.read.parquet(f"{root}/manifest")
        threshold = spark.read.parquet(f"{root}/threshold").first()["threshold"]
        scores = score_saved(keyed.where(F.col("label").isNull()), ["account_id"], manifest, "gbt")
    else:
        labelled = keyed.where(F.col("label").isNotNull())
        folds = stratified_folds(labelled, "account_id", "label", k=k)
        res = cross_validate(keyed, ["account_id"], folds, lambda seed: gbt(params, seed), names, "gbt", f"{root}/models")
        res.oof.write.mode("overwrite").parquet(f"{root}/oof")
        res.manifest.write.mode("overwrite").parquet(f"{root}/manifest")
        oof = spark.read.parquet(f"{root}/oof")
        best = best_threshold(oof, "label", "score")
        best.write.mode("overwrite").parquet(f"{root}/threshold")
        threshold = spark.read.parquet(f"{root}/threshold").first()["threshold"]
        per_fold = roc_auc(oof, "label", "score", ["fold"]).join(
            oof.groupBy("fold").agg(
                F.count_if((F.col("score") >= threshold) & (F.col("label") == 1)).alias("tp"),
                F.count_if((F.col("score") >= threshold) & (F.col("label") == 0)).alias("fp"),
                F.count_if((F.col("score") < threshold) & (F.col("label") == 1)).alias("fn"),
            ), "fold").withColumn("f1", F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                                              2.0 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0))
        per_fold.write.mode("overwrite").parquet(f"{root}/fold_metrics")
        res.test.write.mode("overwrite").parquet(f"{root}/scores")
        scores = spark.read.parquet(f"{root}/scores")
    flagged = scores.select("account_id", "score", (F.col("score") >= F.lit(threshold)).cast("int").alias("black_flag"))
    write_csv(flagged, f"{root}/flags_csv", ["account_id", "black_flag"])
    return flagged


def flag_model_rounds(spark: SparkSession, data_dir: str, k: int = 5, patience: int = 100, max_rounds: int = 8000) -> DataFrame:
    """The AUC of the account flag model after every boosting round in each fold, and the round that is best.

    Trees are added until ``patience`` rounds in a row bring no higher AUC on the accounts of the fold, which the model
    doesn't train on. The trees up to the best round are saved.
    """
    table, _ = account_training_table(spark, data_dir)
    labelled = table.where(F.col("label").isNotNull()).select("account_id", "label", raw_values().alias("values"))
    folds = stratified_folds(labelled, "account_id", "label", k=k)
    model = boost(labelled.join(folds, "account_id"), k, how=Settings(patience=patience, max_rounds=max_rounds))
    write_table(model.saved(spark), output_dir(spark, f"account_flags/{dataset_tag(data_dir)}") + "/rounds_model")
    rounds = [(fold, n, auc, n == model.best[fold]) for fold, n, auc in model.history]
    return spark.createDataFrame(rounds, "fold int, round int, auc double, best boolean")
