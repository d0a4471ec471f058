"""Training-set maintenance: patch tables, pseudo-label augmentation and best-run selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_corrections(df: DataFrame, patches: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite cells of ``columns`` where the patch table has a row for the key.

    A patch row may leave a column null to keep the original value.
    """
    p = patches.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_patched", F.lit(True))
    j = df.join(p, key, "left")
    for c in columns:
        j = j.withColumn(c, F.when(F.col("_patched") & F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return j.withColumn("patched", F.coalesce(F.col("_patched"), F.lit(False))).drop(*[f"_new_{c}" for c in columns], "_patched")


def augment_training_fold(gold: DataFrame, extra: DataFrame, fold: int, fold_col: str = "fold", group: str = "pn_num") -> DataFrame:
    """Training rows for held-out fold ``fold``: gold rows of other folds plus extra (pseudo-labelled)
    rows whose group never appears in the held-out fold, so no held-out note leaks into training."""
    train_gold = gold.where(F.col(fold_col) != fold)
    held_groups = gold.where(F.col(fold_col) == fold).select(group).distinct()
    safe_extra = extra.join(held_groups, group, "left_anti")
    return train_gold.withColumn("pseudo", F.lit(False)).unionByName(
        safe_extra.withColumn("pseudo", F.lit(True)), allowMissingColumns=True
    )


def best_run_per_fold(evals: DataFrame, preds: DataFrame, fold: str = "fold", step: str = "step", score: str = "score") -> DataFrame:
    """Keep each fold's predictions from its best evaluation (highest score, earliest step on ties)."""
    best = evals.groupBy(fold).agg(
        F.max_by(F.col(step), F.struct(F.col(score), -F.col(step))).alias("_best_step")
    )
    return preds.join(best, [fold]).where(F.col(step) == F.col("_best_step")).drop("_best_step")
