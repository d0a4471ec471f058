"""Clinical-note span jobs: which characters of a note express a given concept?

Inputs are ``notes`` (patient histories), ``concepts`` (feature phrases per case) and
``annotations`` (list literals of annotated texts and 's e;s e' character locations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import literals, text
from kiln.operators import spans as SP
from kiln.operators.indexing import global_index, snake_fold
from kiln.sources.ingest import dataset_tag, ingest, split_valid, write_table
from kiln.sources.tables import read_table
from kiln.session import output_dir

ANNOTATION_COLUMNS = ["id", "pn_num", "case_num", "feature_num", "annotation", "location"]


# ---------------------------------------------------------------- building blocks

def parse_annotations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed distinct valid rows, quarantined rows with a reason)."""
    distinct = raw.dropDuplicates()
    ann = literals.parse_list_literal("annotation")
    loc = literals.parse_list_literal("location")
    parsed = distinct.withColumn("_ann", ann).withColumn("_loc", loc)
    reason = (
        F.when(F.col("_ann").isNull(), F.lit("annotation is not a list literal"))
        .when(F.col("_loc").isNull(), F.lit("location is not a list literal"))
        .when(F.size("_ann") != F.size("_loc"), F.lit("annotation and location differ in length"))
    )
    valid, bad = split_valid(parsed, reason)
    clean = valid.select(
        "id", F.col("pn_num").cast("bigint").alias("pn_num"), "case_num", "feature_num",
        F.col("_ann").alias("annotation"), F.col("_loc").alias("location"),
    )
    return clean, bad.drop("_ann", "_loc")


def annotation_fragments(ann: DataFrame) -> DataFrame:
    return SP.fragments(ann, ["id", "pn_num", "feature_num"]).select(
        "id", "pn_num", "feature_num", F.col("entry_pos").cast("int"), F.col("frag_pos").cast("int"), "span_start", "span_end"
    )


def coverage(ann: DataFrame) -> DataFrame:
    """Merged covered ranges per (pn_num, feature_num); rows without fragments get [] and 0."""
    merged = SP.merge_ranges(annotation_fragments(ann), ["pn_num", "feature_num"])
    keys = ann.select("pn_num", "feature_num").distinct()
    return keys.join(merged, ["pn_num", "feature_num"], "left").select(
        "pn_num", "feature_num",
        F.coalesce("ranges", F.array().cast(SP.RANGE_TYPE)).alias("ranges"),
        F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
    )


def offset_check(ann: DataFrame, notes: DataFrame) -> DataFrame:
    frags = annotation_fragments(ann).join(notes.select("pn_num", "pn_history"), "pn_num", "left")
    inside = (F.col("span_start") >= 0) & (F.col("span_end") >= F.col("span_start")) & (F.col("span_end") <= F.length("pn_history"))
    piece = F.substring(F.col("pn_history"), F.col("span_start") + 1, F.col("span_end") - F.col("span_start"))
    per_entry = frags.groupBy("id", "entry_pos").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("frag_pos", piece.alias("p")))), lambda x: x["p"]), " ").alias("expected"),
        F.min(F.when(F.col("pn_history").isNull(), 0).when(inside, 1).otherwise(0)).alias("_ok"),
        F.max(F.col("pn_history").isNull().cast("int")).alias("_missing"),
    )
    texts = ann.select("id", F.posexplode("annotation").alias("entry_pos", "annotation_text"))
    j = texts.join(per_entry, ["id", "entry_pos"], "left")
    expected = F.when(F.col("_missing") == 1, F.lit(None).cast("string")).otherwise(F.col("expected"))
    bad = (F.col("_missing") == 1) | (F.col("_ok") == 0) | (F.col("annotation_text") != F.col("expected"))
    return j.where(F.coalesce(bad, F.lit(False))).select(
        "id", F.col("entry_pos").cast("int"), "annotation_text", expected.alias("expected_text")
    )


def note_folds(examples: DataFrame, k: int = 5) -> DataFrame:
    """Group folds over notes: notes ranked by example count (desc), then pn_num, dealt in snake order."""
    sizes = examples.groupBy("pn_num").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_index(sizes, [F.col("n").desc(), F.col("pn_num").asc()], out="_r")
    return ranked.select("pn_num", snake_fold(F.col("_r"), k).alias("fold"))


def examples(ann: DataFrame, concepts: DataFrame, notes: DataFrame) -> DataFrame:
    """Annotations joined to concept text and note text (left), with note group folds."""
    c = concepts.select("feature_num", "case_num", "feature_text")
    j = ann.join(c, ["feature_num", "case_num"], "left").join(notes.select("pn_num", "case_num", "pn_history"), ["pn_num", "case_num"], "left")
    folds = note_folds(j)
    return j.join(folds, "pn_num", "left").select(
        "id", "pn_num", "feature_num", "feature_text", "pn_history", "annotation", "location", "fold"
    )


def note_tokens(notes: DataFrame) -> DataFrame:
    """(pn_num, token_pos, token, token_start, token_end) for maximal non-white-space runs."""
    return notes.select("pn_num", F.posexplode(text.nonspace_tokens("pn_history")).alias("token_pos", "t")).select(
        "pn_num", F.col("token_pos").cast("int"), F.col("t.token").alias("token"),
        F.col("t.start").alias("token_start"), F.col("t.end").alias("token_end"),
    )


def token_label_rows(ann: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per (annotation, note token) with label 1 when the token overlaps a fragment."""
    frags = annotation_fragments(ann).where(F.col("span_start").isNotNull() & F.col("span_end").isNotNull())
    per_ann = frags.groupBy("id").agg(
        F.collect_list(F.struct(F.col("span_start").alias("start"), F.col("span_end").alias("end"))).alias("frags")
    )
    a = ann.select("id", "pn_num").join(per_ann, "id", "left")
    toks = note_tokens(notes)
    j = a.join(toks, "pn_num")
    hit = F.exists(F.coalesce("frags", F.array().cast(SP.RANGE_TYPE)),
                   lambda f: (F.col("token_start") < f["end"]) & (F.col("token_end") > f["start"]))
    return j.select("id", "token_pos", "token_start", "token_end", F.when(hit, 1).otherwise(0).alias("label"))


def budget(notes: DataFrame, concepts: DataFrame) -> DataFrame:
    n = notes.agg(F.max(F.size(text.nonspace_tokens("pn_history"))).alias("m")).first()["m"] or 0
    c = concepts.agg(F.max(F.size(text.nonspace_tokens("feature_text"))).alias("m")).first()["m"] or 0
    spark = notes.sparkSession
    return spark.createDataFrame([(int(n), int(c), int(n) + int(c) + 3)], "max_note_tokens int, max_concept_tokens int, max_len int")


def masked_examples(notes: DataFrame, seed: int = 42, mask_token: str = "[MASK]", block: int = 512,
                    p_select: float = 0.15, p_mask: float = 0.8, p_random: float = 0.1) -> DataFrame:
    """Masked-language examples: each note cut to its first ``block`` tokens; a seeded hash of
    (seed, note, position) picks about ``p_select`` of them; of those ``p_mask`` become the mask,
    ``p_random`` another corpus token (drawn through a hash into the indexed vocabulary), the rest stay.
    """
    toks = note_tokens(notes).where(F.col("token_pos") < block).select("pn_num", "token_pos", "token")

    def unit(tag: str):
        h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("pn_num"), F.col("token_pos"))
        return (F.abs(h % F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0)

    u_pick, u_kind, u_tok = unit("pick"), unit("kind"), F.xxhash64(F.lit(seed), F.lit("token"), "pn_num", "token_pos")
    vocab = global_index(toks.select("token").distinct(), ["token"], out="vidx")
    n_vocab = vocab.count()
    chosen = toks.withColumn("_pick", u_pick < p_select).withColumn("_kind", u_kind) \
        .withColumn("vidx", F.when(F.lit(n_vocab) > 0, F.pmod(u_tok, F.lit(max(n_vocab, 1)))))
    j = chosen.join(vocab.withColumnRenamed("token", "_rand"), "vidx", "left")
    replaced = (
        F.when(~F.col("_pick"), F.col("token"))
        .when(F.col("_kind") < p_mask, F.lit(mask_token))
        .when(F.col("_kind") < p_mask + p_random, F.col("_rand"))
        .otherwise(F.col("token"))
    )
    return j.select("pn_num", "token_pos", replaced.alias("input_token"), F.when(F.col("_pick"), F.col("token")).alias("label"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def _valid_annotations(spark, data_dir):
    return parse_annotations(read_table(spark, data_dir, "annotations"))[0]


def annotation_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse annotation and location literals, drop exact repeats, quarantine bad rows, write the table."""
    clean, bad = parse_annotations(read_table(spark, data_dir, "annotations"))
    table, _, _ = ingest(spark, "annotations", data_dir, clean, bad, out_root=out_root)
    return table


def annotation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 's e' fragment of each annotation's location entries."""
    return annotation_fragments(_valid_annotations(spark, data_dir))


def span_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotated (note, concept): merged covered ranges and the number of covered characters."""
    return coverage(_valid_annotations(spark, data_dir))


def annotation_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation entries whose text differs from the note text at their offsets."""
    return offset_check(_valid_annotations(spark, data_dir), read_table(spark, data_dir, "notes"))


def span_examples(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Training examples (annotation + concept text + note text + note fold), written partitioned by fold."""
    ex = examples(_valid_annotations(spark, data_dir), read_table(spark, data_dir, "concepts"), read_table(spark, data_dir, "notes"))
    path = out_path or output_dir(spark, f"span_examples/{dataset_tag(data_dir)}")
    write_table(ex, path, partition_by=["fold"])
    return spark.read.parquet(path).select("id", "pn_num", "feature_num", "feature_text", "pn_history", "annotation", "location", "fold")


def token_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotation and note token, 1 when the token overlaps an annotated range, else 0."""
    return token_label_rows(_valid_annotations(spark, data_dir), read_table(spark, data_dir, "notes"))


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence length for the longest note plus the longest concept plus three special tokens."""
    return budget(read_table(spark, data_dir, "notes"), read_table(spark, data_dir, "concepts"))


def concept_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept phrases with year wording, alternative markers and hyphens normalised."""
    return read_table(spark, data_dir, "concepts").select("feature_num", "case_num", text.normalize_concept("feature_text").alias("concept_text"))


def note_whitespace_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes with line breaks and tabs turned into spaces (offsets unchanged)."""
    return read_table(spark, data_dir, "notes").select("pn_num", text.flatten_whitespace("pn_history").alias("text"))


def note_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased note pieces with every punctuation mark as its own piece."""
    return read_table(spark, data_dir, "notes").select("pn_num", text.punctuation_pieces("pn_history").alias("pieces"))


def concept_annotation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept, annotated notes marking it present and absent."""
    ann = _valid_annotations(spark, data_dir)
    counts = ann.groupBy("feature_num").agg(
        F.count_if(F.size("location") > 0).alias("n_present"), F.count_if(F.size("location") == 0).alias("n_absent")
    )
    return read_table(spark, data_dir, "concepts").select("feature_num").join(counts, "feature_num", "left").select(
        "feature_num", F.coalesce("n_present", F.lit(0).cast("bigint")).alias("n_present"),
        F.coalesce("n_absent", F.lit(0).cast("bigint")).alias("n_absent"),
    )


def masked_note_examples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Masked-language examples over the note corpus (about 15% of tokens chosen)."""
    return masked_examples(read_table(spark, data_dir, "notes"), seed=seed)
