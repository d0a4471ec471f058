"""Corpus jobs over the tables of a data folder: each applies one operator to all documents, or pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import decision_list, mixing, ngram_trie, phrase_index, phrases, pii, quality_model, repeats, simhash, toxicity, url_filter
from kiln.llm.common import documents
from kiln.llm.labelled import remainder

# Hosts and path prefixes that are allowed or blocked with all their subdomains.
POLICY = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans that fixed patterns find, and all spans."""
    found = pii.find_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", *map(_count, pii.KINDS), _digest(pii.listed(F.col("base"))).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a trigram model learned from six sevenths of them."""
    return ngram_trie.score_texts(documents(spark, data_dir), remainder(F.col("doc_id"), 7) != 2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and which."""
    found = phrase_index.contamination(documents(spark, data_dir), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated", F.array_join("near", ",").alias("near_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicate_ids(documents(spark, data_dir), shingle=4, radius=4)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, with the terms found; a fifth of the labels is held out."""
    docs, held_out = documents(spark, data_dir), remainder(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), F.array_join("t.terms", ",").alias("terms"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good text; a quarter of the labels is held out."""
    docs, held_out = documents(spark, data_dir), remainder(F.col("doc_id"), 4) == 2
    model = quality_model.train(docs, _table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, by the longest policy rule that fits or by its aliases."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"), POLICY)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, whether it is kept, and the rule that rejects it."""
    judged = decision_list.judge(documents(spark, data_dir).select("doc_id", "text"), _table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"_rules._stats.{c}" for c in counts], "_rules.base_failed", "_rules.kept", "_rules.rule")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources at target weights takes from every document."""
    return mixing.mix_sizes(documents(spark, data_dir))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of an earlier one, and a digest of the words that stay."""
    kept = repeats.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most, of those found 100 times or more."""
    best = phrases.best_collocations(documents(spark, data_dir), top=2000, least=100)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
