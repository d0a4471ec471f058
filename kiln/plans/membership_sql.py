"""Reference SQL (DuckDB dialect) stating what the paper-membership queries return."""

PAIRS = """
  SELECT author_id, unnest(normal_data) AS paper_id, 1 AS label, 'train' AS split FROM train_authors
  UNION ALL SELECT author_id, unnest(outliers), 0, 'train' FROM train_authors
  UNION ALL SELECT author_id, unnest(papers), NULL::INTEGER, 'test' FROM test_authors
"""

MEMBERSHIP_PAIRS_SQL = f"SELECT author_id, paper_id, label::INTEGER AS label, split FROM ({PAIRS})"

MEMBERSHIP_CLASS_BALANCE_SQL = """
SELECT sum(len(normal_data))::BIGINT AS n_normal, sum(len(outliers))::BIGINT AS n_outlier,
       sum(len(outliers)) / (sum(len(normal_data)) + sum(len(outliers))) AS outlier_share
FROM train_authors
"""

PAPER_INGEST_SQL = """
SELECT paper_id, title, nullif(abstract, '') AS abstract, authors, keywords, venue,
       CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year::INTEGER END AS year
FROM papers
"""

PAPER_TEXT_FEATURES_SQL = """
WITH firsts AS (SELECT venue, min(paper_id) AS first_id FROM papers WHERE venue IS NOT NULL GROUP BY venue),
codes AS (SELECT venue, (row_number() OVER (ORDER BY first_id, venue) - 1)::INTEGER AS venue_code FROM firsts)
SELECT p.paper_id,
       len(string_split(p.title, ' '))::INTEGER AS title_len,
       CASE WHEN p.abstract IS NOT NULL THEN len(string_split(p.abstract, ' ')) END::INTEGER AS abstract_len,
       len(p.authors)::INTEGER AS n_authors,
       len(p.keywords)::INTEGER AS n_keywords,
       list_sort(list_distinct(list_transform(list_filter(p.authors, lambda a: a.name IS NOT NULL),
                                              lambda a: replace(lower(a.name), '-', '')))) AS names,
       list_sort(list_distinct(list_filter(list_transform(p.authors, lambda a: a.org), lambda o: o IS NOT NULL AND o <> ''))) AS orgs,
       len(list_distinct(list_filter(list_transform(p.authors, lambda a: a.org), lambda o: o IS NOT NULL AND o <> '')))::INTEGER AS n_orgs,
       coalesce(c.venue_code, -1)::INTEGER AS venue_code
FROM papers p LEFT JOIN codes c ON c.venue = p.venue
"""

MEMBERSHIP_GROUP_RATIOS_SQL = f"""
WITH pr AS ({PAIRS}),
x AS (
  SELECT pr.author_id, pr.paper_id, pr.label, len(p.authors) AS n_authors, p.venue,
         CASE WHEN regexp_full_match(p.year, '[0-9]{{4}}') THEN p.year::INTEGER END AS year
  FROM pr LEFT JOIN papers p ON p.paper_id = pr.paper_id
)
SELECT author_id, paper_id, label::INTEGER AS label, n_authors::INTEGER AS n_authors,
       CASE WHEN avg(n_authors) OVER w <> 0 THEN n_authors / avg(n_authors) OVER w END AS n_authors_ratio,
       year::INTEGER AS year,
       year / (max(year) OVER w - min(year) OVER w + 1) AS year_range_ratio,
       (count(*) OVER (PARTITION BY author_id, venue))::DOUBLE / count(*) OVER w AS venue_share
FROM x
WINDOW w AS (PARTITION BY author_id)
"""

AUTHOR_GROUP_FOLDS_SQL = """
WITH s AS (
  SELECT author_id, (len(normal_data) + len(outliers))::BIGINT AS n_pairs,
         row_number() OVER (ORDER BY len(normal_data) + len(outliers) DESC, author_id) - 1 AS r
  FROM train_authors
)
SELECT author_id, n_pairs,
       (CASE WHEN (r // 5) % 2 = 0 THEN r % 5 ELSE 4 - r % 5 END)::INTEGER AS fold
FROM s
"""

STANDARDIZED_PAIR_FEATURES_SQL = f"""
WITH g AS ({MEMBERSHIP_GROUP_RATIOS_SQL}),
s AS (
  SELECT avg(n_authors) m1, stddev_samp(n_authors) s1, avg(n_authors_ratio) m2, stddev_samp(n_authors_ratio) s2,
         avg(year) m3, stddev_samp(year) s3, avg(year_range_ratio) m4, stddev_samp(year_range_ratio) s4,
         avg(venue_share) m5, stddev_samp(venue_share) s5
  FROM g
)
SELECT author_id, paper_id, label,
       coalesce(CASE WHEN s1 <> 0 THEN (n_authors - m1) / s1 END, 0.0) AS z_n_authors,
       coalesce(CASE WHEN s2 <> 0 THEN (n_authors_ratio - m2) / s2 END, 0.0) AS z_n_authors_ratio,
       coalesce(CASE WHEN s3 <> 0 THEN (year - m3) / s3 END, 0.0) AS z_year,
       coalesce(CASE WHEN s4 <> 0 THEN (year_range_ratio - m4) / s4 END, 0.0) AS z_year_range_ratio,
       coalesce(CASE WHEN s5 <> 0 THEN (venue_share - m5) / s5 END, 0.0) AS z_venue_share
FROM g, s
"""

_ORG_WEIGHTS = r"""
docs AS (
  SELECT paper_id, regexp_extract_all(lower(array_to_string(list_transform(authors, lambda a: a.org), ' ')),
                                      '[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]{2,}') AS t
  FROM papers
),
terms AS (
  SELECT paper_id, unnest(list_concat(t, CASE WHEN len(t) >= 2
         THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE [] END)) AS term
  FROM docs
),
tf AS (SELECT paper_id, term, count(*)::DOUBLE AS tf FROM terms GROUP BY 1, 2),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM papers),
raw AS (SELECT tf.paper_id, tf.term, tf.tf * (ln((1 + n.n) / (1 + dfs.df)) + 1) AS w FROM tf JOIN dfs USING (term), n),
norms AS (SELECT paper_id, sqrt(sum(w * w)) AS nrm FROM raw GROUP BY 1),
weights AS (SELECT raw.paper_id, term, w / nrm AS weight FROM raw JOIN norms USING (paper_id))
"""

ORG_CENTROID_DISTANCE_SQL = f"""
WITH pr AS ({PAIRS}),
{_ORG_WEIGHTS},
sizes AS (SELECT author_id, count(*) AS n FROM pr GROUP BY 1),
cent AS (
  SELECT pr.author_id, w.term, sum(w.weight) / any_value(s.n) AS c
  FROM pr JOIN weights w ON w.paper_id = pr.paper_id JOIN sizes s ON s.author_id = pr.author_id
  GROUP BY 1, 2
),
cn AS (SELECT author_id, sqrt(sum(c * c)) AS cn FROM cent GROUP BY 1),
up AS (SELECT DISTINCT author_id, paper_id FROM pr),
dots AS (
  SELECT up.author_id, up.paper_id, sum(w.weight * c.c) AS dot
  FROM up JOIN weights w ON w.paper_id = up.paper_id JOIN cent c ON c.author_id = up.author_id AND c.term = w.term
  GROUP BY 1, 2
),
vn AS (SELECT paper_id, sqrt(sum(weight * weight)) AS vn FROM weights GROUP BY 1),
d AS (
  SELECT up.author_id, up.paper_id,
         CASE WHEN coalesce(vn.vn, 0) = 0 AND coalesce(cn.cn, 0) = 0 THEN 0.0
              WHEN coalesce(vn.vn, 0) = 0 OR coalesce(cn.cn, 0) = 0 THEN 0.5
              ELSE 1 - coalesce(dots.dot, 0) / (vn.vn * cn.cn) END AS distance
  FROM up LEFT JOIN vn ON vn.paper_id = up.paper_id LEFT JOIN cn ON cn.author_id = up.author_id
  LEFT JOIN dots ON dots.author_id = up.author_id AND dots.paper_id = up.paper_id
)
SELECT pr.author_id, pr.paper_id, d.distance FROM pr JOIN d ON d.author_id = pr.author_id AND d.paper_id = pr.paper_id
"""

ABSTRACT_LINE_CORPUS_SQL = r"""
SELECT paper_id, translate(abstract, chr(10) || chr(13) || chr(9), '   ') AS line
FROM papers WHERE abstract IS NOT NULL AND abstract <> ''
"""

ABSTRACT_TOKENS_SQL = r"""
SELECT paper_id,
       regexp_split_to_array(regexp_replace(lower(coalesce(abstract, '')), '[\p{Nd},.:\-()/%<>]', ' ', 'g'), '[\s\p{Z}]+') AS tokens
FROM papers
"""

TITLE_TOKENS_SQL = """
SELECT paper_id, string_split(replace(replace(lower(title), '.', ''), ',', ''), ' ') AS tokens FROM papers
"""

AUTHOR_ORG_TEXT_SQL = """
SELECT paper_id,
       CASE WHEN len(authors) = 0 THEN ['NAN'] ELSE list_transform(authors, lambda a: a.name) END AS names,
       CASE WHEN len(authors) = 0 THEN ['NAN'] ELSE list_transform(authors, lambda a: a.org) END AS orgs,
       CASE WHEN len(authors) = 0 THEN 'NAN'
            ELSE array_to_string(list_transform(authors, lambda a: replace(a.org, ' ', '_')), ' ') END AS org_text
FROM papers
"""

COAUTHOR_OVERLAP_SQL = f"""
WITH own AS (SELECT 'train' AS split, author_id, replace(lower(name), '-', '') AS own FROM train_authors
             UNION ALL SELECT 'test', author_id, replace(lower(name), '-', '') FROM test_authors),
p AS (SELECT DISTINCT split, author_id, paper_id FROM ({PAIRS})),
a AS (SELECT DISTINCT paper_id, replace(lower(x.name), '-', '') AS name FROM (SELECT paper_id, unnest(authors) AS x FROM papers)),
c AS (SELECT p.*, a.name FROM p JOIN own USING (split, author_id) JOIN a USING (paper_id) WHERE a.name <> '' AND a.name <> own),
m AS (SELECT c.split, c.author_id, c.paper_id, count(DISTINCT c.name) AS shared, count(DISTINCT d.paper_id) AS linked
      FROM c JOIN c d ON d.split = c.split AND d.author_id = c.author_id AND d.name = c.name AND d.paper_id <> c.paper_id GROUP BY ALL),
n AS (SELECT split, author_id, paper_id, count(*) AS n FROM c GROUP BY ALL)
SELECT p.split, p.author_id, p.paper_id, coalesce(n.n, 0) AS n_coauthors, coalesce(m.linked, 0) AS n_linked_papers,
       coalesce(m.shared, 0) AS n_shared_coauthors,
       coalesce(m.linked, 0) / nullif(count(*) OVER (PARTITION BY p.split, p.author_id) - 1, 0) AS linked_share
FROM p LEFT JOIN n USING (split, author_id, paper_id) LEFT JOIN m USING (split, author_id, paper_id)
"""
