"""Paper-membership jobs: which papers are wrongly assigned to an author?

Inputs are ``papers`` (nested authors and keywords), ``train_authors`` (correct and wrong
paper lists) and ``test_authors`` (unlabelled lists). Pairs (author, paper) are the unit of
every feature; per-author statistics are aggregates joined back on the author key.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import text
from kiln.operators.encoders import first_seen_codes, standardize
from kiln.operators.indexing import global_index, snake_fold
from kiln.operators.record_encoder import HashingTextEncoder, encode_records
from kiln.operators.text_vectors import term_counts, tfidf, truncated_svd_projection
from kiln.operators.windows import group_stat
from kiln.plans import paper_spaces
from kiln.sources.ingest import dataset_tag, write_table
from kiln.sources.tables import read_table
from kiln.session import checkpoint_root, output_dir

PAPER_COLUMNS = ["paper_id", "title", "abstract", "authors", "keywords", "venue", "year"]


# ---------------------------------------------------------------- building blocks

def clean_papers(papers: DataFrame) -> DataFrame:
    """Blank abstract -> null; year -> int when exactly four digits, else null."""
    return papers.select(
        "paper_id", "title",
        F.nullif(F.col("abstract"), F.lit("")).alias("abstract"),
        "authors", "keywords", "venue",
        F.when(F.col("year").rlike(r"\A[0-9]{4}\z"), F.col("year").cast("int")).alias("year"),
    )


def explode_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per list entry: normal_data -> label 1, outliers -> 0, test papers -> null."""
    tr = train.select(
        "author_id",
        F.inline(F.concat(
            F.transform("normal_data", lambda p: F.struct(p.alias("paper_id"), F.lit(1).alias("label"))),
            F.transform("outliers", lambda p: F.struct(p.alias("paper_id"), F.lit(0).alias("label"))),
        )),
    ).withColumn("split", F.lit("train"))
    te = test.select(
        "author_id", F.explode("papers").alias("paper_id"), F.lit(None).cast("int").alias("label"), F.lit("test").alias("split")
    )
    return tr.unionByName(te)


def shared_coauthors(train: DataFrame, test: DataFrame, papers: DataFrame) -> DataFrame:
    """Per (split, author, paper), the paper's co-authors and how many of the author's other papers they are on.

    Papers are numbered within their author's list. For each co-author, 64-bit words mark the papers that name them;
    a paper's words are combined over its co-authors and their bits counted, so that papers are never paired.
    """
    plain = lambda name: F.replace(F.lower(name), F.lit("-"), F.lit(""))
    lists = train.select(F.lit("train").alias("split"), "author_id", "name", F.concat("normal_data", "outliers").alias("papers")).unionByName(
        test.select(F.lit("test").alias("split"), "author_id", "name", "papers"))
    lists = lists.withColumn("papers", F.array_distinct("papers"))
    pairs = lists.select("split", "author_id", plain("name").alias("_own"), F.size("papers").alias("_size"), F.posexplode("papers").alias("_at", "paper_id"))
    names = papers.select("paper_id", F.array_distinct(F.transform("authors", lambda a: plain(a["name"]))).alias("_names"))
    pairs = pairs.join(names, "paper_id", "left").withColumn("_names", F.filter("_names", lambda n: (n != "") & ~n.eqNullSafe(F.col("_own"))))
    author, paper = ["split", "author_id"], ["split", "author_id", "_at"]
    named = pairs.select(*paper, F.explode("_names").alias("_name"))
    marks = named.groupBy(*author, "_name", F.floor(F.col("_at") / 64).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, _at % 64))").alias("_bits"))
    met = named.join(marks, [*author, "_name"])
    shared = met.groupBy(*paper, "_name").agg(F.sum(F.bit_count("_bits")).alias("_n")).groupBy(*paper).agg(F.count_if(F.col("_n") > 1).cast("int").alias("shared"))
    linked = met.groupBy(*paper, "_word").agg(F.bit_or("_bits").alias("_bits")).groupBy(*paper).agg((F.sum(F.bit_count("_bits")) - 1).cast("int").alias("linked"))
    n_linked = F.coalesce("linked", F.lit(0))
    return pairs.join(shared, paper, "left").join(linked, paper, "left").select(
        *author, "paper_id", F.coalesce(F.array_size("_names"), F.lit(0)).alias("n_coauthors"), n_linked.alias("n_linked_papers"),
        F.coalesce("shared", F.lit(0)).alias("n_shared_coauthors"), F.try_divide(n_linked, F.col("_size") - 1).alias("linked_share"),
    )


def class_balance(train: DataFrame) -> DataFrame:
    agg = train.agg(
        F.sum(F.size("normal_data")).cast("bigint").alias("n_normal"),
        F.sum(F.size("outliers")).cast("bigint").alias("n_outlier"),
    )
    return agg.select("n_normal", "n_outlier",
                      F.try_divide(F.col("n_outlier"), F.col("n_normal") + F.col("n_outlier")).cast("double").alias("outlier_share"))


def text_features(papers: DataFrame) -> DataFrame:
    names = F.array_sort(F.array_distinct(F.transform(
        F.filter("authors", lambda a: a["name"].isNotNull()), lambda a: F.replace(F.lower(a["name"]), F.lit("-"), F.lit(""))
    )))
    orgs = F.array_sort(F.array_distinct(F.filter(F.transform("authors", lambda a: a["org"]), lambda o: o.isNotNull() & (o != ""))))
    base = papers.select(
        "paper_id", "venue",
        F.size(F.split("title", " ", -1)).alias("title_len"),
        F.when(F.col("abstract").isNotNull(), F.size(F.split("abstract", " ", -1))).alias("abstract_len"),
        F.size("authors").alias("n_authors"),
        F.size("keywords").alias("n_keywords"),
        names.alias("names"), orgs.alias("orgs"),
    ).withColumn("n_orgs", F.size("orgs"))
    coded = first_seen_codes(base, "venue", "paper_id", out="venue_code")
    return coded.select("paper_id", "title_len", "abstract_len", "n_authors", "n_keywords", "names", "orgs", "n_orgs", "venue_code")


def group_ratios(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Pair fields relative to the author's pairs: ratio to mean, ratio to range and venue share."""
    p = papers.select(
        "paper_id", F.size("authors").alias("n_authors"), "venue",
        F.when(F.col("year").rlike(r"\A[0-9]{4}\z"), F.col("year").cast("int")).alias("year"),
    )
    x = pairs.select("author_id", "paper_id", "label").join(p, "paper_id", "left")
    x = group_stat(x, ["author_id"], {
        "_mean_na": F.avg("n_authors"), "_ymax": F.max("year"), "_ymin": F.min("year"), "_n": F.count(F.lit(1)),
    })
    venue_counts = x.groupBy("author_id", "venue").agg(F.count(F.lit(1)).alias("_nv"))
    x = x.join(venue_counts, (x["author_id"] == venue_counts["author_id"]) & x["venue"].eqNullSafe(venue_counts["venue"]), "left") \
        .drop(venue_counts["author_id"]).drop(venue_counts["venue"])
    return x.select(
        "author_id", "paper_id", "label", "n_authors",
        F.when(F.col("_mean_na") != 0, F.col("n_authors") / F.col("_mean_na")).alias("n_authors_ratio"),
        "year",
        (F.col("year") / (F.col("_ymax") - F.col("_ymin") + 1)).cast("double").alias("year_range_ratio"),
        (F.col("_nv") / F.col("_n")).cast("double").alias("venue_share"),
    )


def org_documents(papers: DataFrame) -> DataFrame:
    """Per paper, its organisations joined by spaces, lower-cased."""
    return papers.select("paper_id", F.lower(F.array_join(F.transform("authors", lambda a: a["org"]), " ")).alias("doc"))


def org_tfidf(papers: DataFrame) -> DataFrame:
    docs = org_documents(papers)
    n_docs = docs.count()
    counts = term_counts(docs, "paper_id", text.with_bigrams(text.word_runs("doc")))
    return tfidf(counts, "paper_id", n_docs)


def centroid_distance(pairs: DataFrame, weights: DataFrame, item: str = "paper_id", group: str = "author_id") -> DataFrame:
    """Cosine distance of each pair's unit vector from the mean vector of its group's pairs.

    Long form throughout: centroid (group, term) = sum of weights / number of the group's pairs
    (missing items count as zero vectors); dot products and norms are aggregates. Distance is
    1 - cosine, 0.5 when exactly one vector is zero and 0 when both are.
    """
    p = pairs.select(group, item)
    sizes = p.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # the weights of paired items feed three aggregates below: keep only those and write them once
    checkpoint_root(pairs.sparkSession)
    weights = weights.join(p.select(item).distinct(), item, "left_semi").checkpoint(eager=True)
    # every pair, repeats included, counts in its group's centroid
    pw = p.join(weights, item)
    centroid = pw.groupBy(group, "term").agg(F.sum("weight").alias("_s")).join(sizes, group) \
        .select(group, "term", (F.col("_s") / F.col("_n")).alias("c"))
    cnorm = centroid.groupBy(group).agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("_cn"))
    # the distance depends only on (group, item): compute it once per distinct pair, join it to every repeat
    distinct_pw = p.distinct().join(weights, item)
    dots = distinct_pw.join(centroid, [group, "term"]).groupBy(group, item).agg(F.sum(F.col("weight") * F.col("c")).alias("_dot"))
    vnorm = weights.groupBy(item).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_vn"))
    out = p.join(vnorm, item, "left").join(dots, [group, item], "left").join(cnorm, group, "left")
    vz = F.coalesce(F.col("_vn"), F.lit(0.0)) == 0
    cz = F.coalesce(F.col("_cn"), F.lit(0.0)) == 0
    dist = (
        F.when(vz & cz, F.lit(0.0))
        .when(vz | cz, F.lit(0.5))
        .otherwise(1.0 - F.coalesce(F.col("_dot"), F.lit(0.0)) / (F.col("_vn") * F.col("_cn")))
    )
    return out.select(group, item, dist.alias("distance"))


def author_folds(train: DataFrame, k: int = 5) -> DataFrame:
    sized = train.select("author_id", (F.size("normal_data") + F.size("outliers")).cast("bigint").alias("n_pairs"))
    ranked = global_index(sized, [F.col("n_pairs").desc(), F.col("author_id").asc()], out="_r")
    return ranked.select("author_id", "n_pairs", snake_fold(F.col("_r"), k).alias("fold"))


def org_text_table(papers: DataFrame) -> DataFrame:
    empty = F.size("authors") == 0
    nan = F.array(F.lit("NAN"))
    names = F.transform("authors", lambda a: a["name"])
    orgs = F.transform("authors", lambda a: a["org"])
    org_text = F.array_join(F.transform(orgs, lambda o: F.replace(o, F.lit(" "), F.lit("_"))), " ")
    return papers.select(
        "paper_id",
        F.when(empty, nan).otherwise(names).alias("names"),
        F.when(empty, nan).otherwise(orgs).alias("orgs"),
        F.when(empty, F.lit("NAN")).otherwise(org_text).alias("org_text"),
    )


def title_vectors(papers: DataFrame) -> DataFrame:
    """(paper_id, vec): mean vector of each paper's title words, learned on these titles."""
    return paper_spaces.place_words(papers, paper_spaces.title_words, paper_spaces.fit_words(papers, paper_spaces.title_words))


def org_svd(papers: DataFrame, k: int = 32) -> DataFrame:
    docs = org_text_table(papers).select("paper_id", F.lower("org_text").alias("doc"))
    n_docs = docs.count()
    weights = tfidf(term_counts(docs, "paper_id", text.with_bigrams(text.word_runs("doc"))), "paper_id", n_docs)
    return truncated_svd_projection(weights, "paper_id", k, all_docs=papers)


def paper_encodings(papers: DataFrame, encoder_factory=None, dim: int = 64) -> DataFrame:
    """One pooled vector per paper over title, abstract, venue, author names, keywords and affiliations."""
    factory = encoder_factory or (lambda: HashingTextEncoder(dim))
    recs = papers.select(
        "paper_id", "title", "abstract", "venue",
        F.array_join(F.transform("authors", lambda a: a["name"]), ", ").alias("author_names"),
        F.array_join("keywords", ", ").alias("keyword_text"),
        F.array_join(F.transform("authors", lambda a: a["org"]), ", ").alias("affiliations"),
    )
    return encode_records(recs, "paper_id", ["title", "abstract", "venue", "author_names", "keyword_text", "affiliations"], factory, dim)


def vector_distance(a: Column, b: Column) -> Column:
    """Cosine distance of two arrays: 0.5 if exactly one is all zeros, 0 if both are."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(size > 0, 1 - dot(a, b) / size).when((dot(a, a) > 0) | (dot(b, b) > 0), 0.5).otherwise(0.0)


def vector_centroids(pairs: DataFrame, vecs: DataFrame, name: str, dim: int) -> DataFrame:
    """Attach a paper vector and the element-wise mean of it over the author's pairs (missing = zeros)."""
    x = pairs.select("author_id", "paper_id").distinct().join(vecs, "paper_id", "left") \
        .withColumn("vec", F.coalesce("vec", F.array_repeat(F.lit(0.0).cast("float"), dim)))
    w = pairs.select("author_id", "paper_id").join(x.select("paper_id", "author_id", "vec"), ["author_id", "paper_id"])
    mean = Summarizer.mean(array_to_vector(F.col("vec").cast("array<double>")))
    cent = w.groupBy("author_id").agg(vector_to_array(mean, "float32").alias(f"{name}_centroid"))
    return x.select("author_id", "paper_id", F.col("vec").alias(name)).join(cent, "author_id", "left")


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def _pairs(spark, data_dir):
    return explode_pairs(read_table(spark, data_dir, "train_authors"), read_table(spark, data_dir, "test_authors"))


def paper_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed, keyed paper table (blank abstract and year markers to null), with a count report of blanks."""
    raw = read_table(spark, data_dir, "papers")
    clean = clean_papers(raw)
    report = raw.agg(
        F.count_if(F.col("year") == "").alias("blank_years"),
        F.count_if(F.col("abstract") == "").alias("blank_abstracts"),
        F.count_if(F.col("abstract").isNull()).alias("null_abstracts"),
    )
    root = out_root or output_dir(spark, f"papers/{dataset_tag(data_dir)}")
    write_table(report, f"{root}/report")
    write_table(clean, f"{root}/clean")
    return spark.read.parquet(f"{root}/clean")


def membership_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(author, paper) pairs labelled 1 (correct), 0 (wrong) or null (to be checked)."""
    return _pairs(spark, data_dir)


def coauthor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each author-paper pair, how many of the author's other papers share a co-author with it."""
    return shared_coauthors(*[read_table(spark, data_dir, t) for t in ("train_authors", "test_authors", "papers")])


def membership_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of correct and wrong assignments over the labelled authors."""
    return class_balance(read_table(spark, data_dir, "train_authors"))


def paper_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper: title/abstract lengths, author and keyword counts, name and org sets, venue code."""
    return text_features(read_table(spark, data_dir, "papers"))


def membership_group_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: author-count ratio to the author's mean, year ratio to range, venue share."""
    return group_ratios(_pairs(spark, data_dir), read_table(spark, data_dir, "papers"))


def org_centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: cosine distance of the paper's org TF-IDF vector from the author's centroid."""
    papers = read_table(spark, data_dir, "papers")
    return centroid_distance(_pairs(spark, data_dir), org_tfidf(papers))


def author_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five size-balanced folds of labelled authors (largest first, dealt in snake order)."""
    return author_folds(read_table(spark, data_dir, "train_authors"))


def standardized_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair ratio features scaled to zero mean and unit sample deviation, missing as 0."""
    cols = ["n_authors", "n_authors_ratio", "year", "year_range_ratio", "venue_share"]
    z = standardize(membership_group_ratios(spark, data_dir), cols)
    return z.select("author_id", "paper_id", "label", *[f"z_{c}" for c in cols])


def abstract_line_corpus(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One whitespace-flattened abstract per line; written as a text corpus for language-model training."""
    papers = read_table(spark, data_dir, "papers")
    lines = papers.select("paper_id", text.flatten_whitespace("abstract").alias("line")).where(
        F.col("line").isNotNull() & (F.col("line") != "")
    )
    path = out_path or output_dir(spark, f"abstract_corpus/{dataset_tag(data_dir)}")
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def abstract_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prose tokens of each abstract for word-vector training."""
    return read_table(spark, data_dir, "papers").select("paper_id", text.prose_tokens("abstract").alias("tokens"))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens of each paper for word-vector training."""
    return read_table(spark, data_dir, "papers").select("paper_id", text.title_tokens("title").alias("tokens"))


def author_org_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper: author names, organisations and an org text with phrases as single tokens."""
    return org_text_table(read_table(spark, data_dir, "papers"))


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-dimensional word vectors learned on titles, mean-pooled per paper."""
    return title_vectors(read_table(spark, data_dir, "papers"))


def org_text_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and bigram TF-IDF of org text reduced to 32 truncated singular directions per paper."""
    return org_svd(read_table(spark, data_dir, "papers"))


def paper_encoder_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pooled encoder vector per paper (hashing encoder by default; pass another via paper_encodings)."""
    return paper_encodings(read_table(spark, data_dir, "papers"))


def membership_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The full pair feature table: scalar and standardised features, four embeddings with their author centroids, and
    the distance from each, written as one Parquet table and returned read back.

    Embedding spaces are fitted once for a set of papers and saved; a later run over the same papers applies them.
    """
    papers = read_table(spark, data_dir, "papers")
    pairs = _pairs(spark, data_dir)
    ratios = group_ratios(pairs, papers)
    cols = ["n_authors", "n_authors_ratio", "year", "year_range_ratio", "venue_share"]
    z = standardize(ratios, cols)
    tf = text_features(clean_papers(papers)).select("paper_id", "title_len", "abstract_len", "n_keywords", "n_orgs", "venue_code")
    dist = centroid_distance(pairs, org_tfidf(papers)).groupBy("author_id", "paper_id").agg(F.first("distance").alias("org_distance"))
    table = z.join(tf, "paper_id", "left").join(dist, ["author_id", "paper_id"], "left")
    root, version = output_dir(spark, f"membership_spaces/{dataset_tag(data_dir)}"), paper_spaces.digest(papers)
    words = lambda name, tokens: paper_spaces.place_words(
        papers, tokens, paper_spaces.saved(spark, f"{root}/{name}", version, lambda: paper_spaces.fit_words(papers, tokens))
    )
    terms = paper_spaces.saved(spark, f"{root}/org_terms", version, lambda: paper_spaces.fit_org_terms(papers))
    for name, vecs, dim in [
        ("title_vec", words("title_words", paper_spaces.title_words), 32),
        ("abstract_vec", words("abstract_words", paper_spaces.abstract_words), 32),
        ("org_svd", paper_spaces.place_orgs(papers, terms).select("paper_id", F.col("svd").cast("array<float>").alias("vec")), 32),
        ("encoder_vec", paper_encodings(papers), 64),
    ]:
        placed = vector_centroids(pairs, vecs, name, dim)
        placed = placed.withColumn(f"{name}_distance", vector_distance(F.col(name), F.col(f"{name}_centroid")))
        table = table.join(placed, ["author_id", "paper_id"], "left")
    path = out_path or output_dir(spark, f"membership_features/{dataset_tag(data_dir)}")
    write_table(table, path)
    return spark.read.parquet(path)
