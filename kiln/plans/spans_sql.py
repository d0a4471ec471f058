"""Reference SQL (DuckDB dialect) stating what the clinical-note span queries return."""

# DuckDB's patterns have no possessive repeats and need none, as its engine never goes back.
ELEMENT = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
LIST_LITERAL = r"\[\s*(?:(?:" + ELEMENT + r")(?:\s*,\s*(?:" + ELEMENT + r"))*\s*,?\s*)?\]"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _unescape(x: str) -> str:
    s = f"replace({x}, '\\\\', chr(0))"
    for esc, ch in [("\\'", "''''"), ('\\"', "'\"'"), ("\\n", "chr(10)"), ("\\t", "chr(9)"), ("\\r", "chr(13)")]:
        s = f"replace({s}, {_lit(esc)}, {ch})"
    return f"replace({s}, chr(0), '\\')"


def _parsed(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_lit(LIST_LITERAL)}) THEN "
            f"list_transform(regexp_extract_all({col}, {_lit(ELEMENT)}), lambda e: {_unescape('substr(e, 2, length(e) - 2)')}) END")


VALID_ANNOTATIONS = f"""
  SELECT id, pn_num::BIGINT AS pn_num, case_num, feature_num, a AS annotation, l AS location
  FROM (SELECT *, {_parsed('annotation')} AS a, {_parsed('location')} AS l FROM (SELECT DISTINCT * FROM annotations))
  WHERE a IS NOT NULL AND l IS NOT NULL AND len(a) = len(l)
"""

ANNOTATION_INGEST_SQL = VALID_ANNOTATIONS

FRAGMENTS = f"""
  WITH v AS ({VALID_ANNOTATIONS}),
  e AS (SELECT id, pn_num, feature_num, unnest(location) AS entry, unnest(range(len(location))) AS entry_pos FROM v),
  f AS (SELECT id, pn_num, feature_num, entry_pos, unnest(string_split(entry, ';')) AS frag,
               unnest(range(len(string_split(entry, ';')))) AS frag_pos FROM e)
  SELECT id, pn_num, feature_num, entry_pos::INTEGER AS entry_pos, frag_pos::INTEGER AS frag_pos,
         TRY_CAST(regexp_split_to_array(trim(frag), '\\s+')[1] AS INTEGER) AS span_start,
         TRY_CAST(regexp_split_to_array(trim(frag), '\\s+')[2] AS INTEGER) AS span_end
  FROM f
"""

ANNOTATION_SPANS_SQL = FRAGMENTS

SPAN_COVERAGE_SQL = f"""
WITH fr AS ({FRAGMENTS}),
o AS (
  SELECT pn_num, feature_num, span_start, span_end,
         CASE WHEN max(span_end) OVER (PARTITION BY pn_num, feature_num ORDER BY span_start, span_end
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                OR span_start > max(span_end) OVER (PARTITION BY pn_num, feature_num ORDER BY span_start, span_end
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 1 ELSE 0 END AS opens
  FROM fr WHERE span_start IS NOT NULL AND span_end IS NOT NULL
),
i AS (SELECT *, sum(opens) OVER (PARTITION BY pn_num, feature_num ORDER BY span_start, span_end
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM o),
m AS (SELECT pn_num, feature_num, island, min(span_start) AS s, max(span_end) AS e FROM i GROUP BY 1, 2, 3),
g AS (SELECT pn_num, feature_num, list({{'start': s, 'end': e}} ORDER BY s) AS ranges, sum(e - s)::INTEGER AS n_chars
      FROM m GROUP BY 1, 2),
k AS (SELECT DISTINCT pn_num, feature_num FROM ({VALID_ANNOTATIONS}))
SELECT k.pn_num, k.feature_num, coalesce(g.ranges, []) AS ranges, coalesce(g.n_chars, 0) AS n_chars
FROM k LEFT JOIN g ON g.pn_num = k.pn_num AND g.feature_num = k.feature_num
"""

ANNOTATION_OFFSET_CHECK_SQL = f"""
WITH fr AS ({FRAGMENTS}),
j AS (SELECT fr.*, n.pn_history FROM fr LEFT JOIN notes n ON n.pn_num = fr.pn_num),
pe AS (
  SELECT id, entry_pos,
         string_agg(substr(pn_history, span_start + 1, span_end - span_start), ' ' ORDER BY frag_pos) AS expected,
         min(CASE WHEN pn_history IS NULL THEN 0
                  WHEN span_start >= 0 AND span_end >= span_start AND span_end <= length(pn_history) THEN 1 ELSE 0 END) AS ok,
         max(CASE WHEN pn_history IS NULL THEN 1 ELSE 0 END) AS missing
  FROM j GROUP BY 1, 2
),
t AS (SELECT id, unnest(annotation) AS annotation_text, unnest(range(len(annotation))) AS entry_pos FROM ({VALID_ANNOTATIONS}))
SELECT t.id, t.entry_pos::INTEGER AS entry_pos, t.annotation_text,
       CASE WHEN pe.missing = 1 THEN NULL ELSE pe.expected END AS expected_text
FROM t LEFT JOIN pe ON pe.id = t.id AND pe.entry_pos = t.entry_pos
WHERE coalesce(pe.missing = 1 OR pe.ok = 0 OR t.annotation_text <> pe.expected, false)
"""

CONCEPT_TEXT_NORMALIZE_SQL = """
SELECT feature_num, case_num, replace(replace(replace(feature_text, 'I-year', '1-year'), '-OR-', ' or '), '-', ' ') AS concept_text
FROM concepts
"""

NOTE_WHITESPACE_FLATTEN_SQL = """
SELECT pn_num, translate(pn_history, chr(10) || chr(13) || chr(9), '   ') AS text FROM notes
"""

NOTE_NORMALIZE_SQL = r"""
SELECT pn_num, regexp_extract_all(lower(pn_history), '\p{P}|[^\p{P}\s]+') AS pieces FROM notes
"""

CONCEPT_ANNOTATION_COUNTS_SQL = f"""
WITH v AS ({VALID_ANNOTATIONS})
SELECT c.feature_num,
       count(v.id) FILTER (WHERE len(v.location) > 0) AS n_present,
       count(v.id) FILTER (WHERE len(v.location) = 0) AS n_absent
FROM concepts c LEFT JOIN v ON v.feature_num = c.feature_num
GROUP BY c.feature_num
"""

# Tokens as maximal runs of non-white-space characters, found character by character.
NOTE_TOKENS = r"""
  WITH ch AS (
    SELECT pn_num, i, regexp_matches(substr(pn_history, i + 1, 1), '\s') AS sp,
           i = 0 OR regexp_matches(substr(pn_history, i, 1), '\s') AS after_sp
    FROM (SELECT pn_num, pn_history, unnest(range(length(pn_history))) AS i FROM notes)
  ),
  st AS (SELECT pn_num, i, sum(CASE WHEN NOT sp AND after_sp THEN 1 ELSE 0 END)
                                 OVER (PARTITION BY pn_num ORDER BY i) AS tok FROM ch WHERE NOT sp)
  SELECT pn_num, (tok - 1)::INTEGER AS token_pos, min(i)::INTEGER AS token_start, (max(i) + 1)::INTEGER AS token_end
  FROM st GROUP BY pn_num, tok
"""

TOKEN_LABELS_SQL = f"""
WITH tk AS ({NOTE_TOKENS}),
fr AS ({FRAGMENTS}),
v AS ({VALID_ANNOTATIONS})
SELECT v.id, tk.token_pos, tk.token_start, tk.token_end,
       CASE WHEN EXISTS (SELECT 1 FROM fr WHERE fr.id = v.id AND tk.token_start < fr.span_end AND tk.token_end > fr.span_start)
            THEN 1 ELSE 0 END AS label
FROM v JOIN tk ON tk.pn_num = v.pn_num
"""

TOKEN_BUDGET_SQL = r"""
WITH n AS (SELECT coalesce(max(len(regexp_extract_all(pn_history, '[^\s]+'))), 0) AS m FROM notes),
c AS (SELECT coalesce(max(len(regexp_extract_all(feature_text, '[^\s]+'))), 0) AS m FROM concepts)
SELECT n.m::INTEGER AS max_note_tokens, c.m::INTEGER AS max_concept_tokens, (n.m + c.m + 3)::INTEGER AS max_len FROM n, c
"""

SPAN_EXAMPLES_SQL = f"""
WITH v AS ({VALID_ANNOTATIONS}),
j AS (
  SELECT v.id, v.pn_num, v.feature_num, c.feature_text, n.pn_history, v.annotation, v.location
  FROM v LEFT JOIN concepts c ON c.feature_num = v.feature_num AND c.case_num = v.case_num
         LEFT JOIN notes n ON n.pn_num = v.pn_num AND n.case_num = v.case_num
),
r AS (SELECT pn_num, row_number() OVER (ORDER BY count(*) DESC, pn_num) - 1 AS r FROM j GROUP BY pn_num)
SELECT j.*, (CASE WHEN (r.r // 5) % 2 = 0 THEN r.r % 5 ELSE 4 - r.r % 5 END)::INTEGER AS fold
FROM j JOIN r ON r.pn_num = j.pn_num
"""
