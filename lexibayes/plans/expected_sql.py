"""DuckDB SQL stating what the recipes return, used to test them.

Each constant is one statement over the raw tables registered as views named
`corpus_files`, `inbox_docs` and `count_exports`. They are written
independently of the Spark code: documents are deduplicated with window
functions, and scores are computed in the dense form (every document x class x
term occurrence) rather than with the sparse identity the library uses.

Text decoding: DuckDB renders a BLOB as text with every control, quote,
backslash and non-ASCII byte escaped as \\xNN. The DECODED expression marks the
escapes that form valid UTF-8 (and the escaped ASCII bytes) with chr(1), turns
every remaining escape into U+FFFD, and decodes the result.
"""

from __future__ import annotations

_MARK = "chr(1)"
# Valid UTF-8 sequences in the escaped text, longest first, with the number of bytes they hold.
_VALID_SEQUENCES = [
    (r"\\x(F0)\\x(9[0-9A-F]|[AB][0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", 4),
    (r"\\x(F[1-3])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", 4),
    (r"\\x(F4)\\x(8[0-9A-F])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", 4),
    (r"\\x(E0)\\x([AB][0-9A-F])\\x([89AB][0-9A-F])", 3),
    (r"\\x(E[1-9A-CEF])\\x([89AB][0-9A-F])\\x([89AB][0-9A-F])", 3),
    (r"\\x(ED)\\x([89][0-9A-F])\\x([89AB][0-9A-F])", 3),
    (r"\\x(C[2-9A-F]|D[0-9A-F])\\x([89AB][0-9A-F])", 2),
    (r"\\x([0-7][0-9A-F])", 1),
]


def decoded(col: str) -> str:
    """DuckDB expression: the text of a BLOB column, bytes outside valid UTF-8 sequences as U+FFFD."""
    expr = f"CAST({col} AS VARCHAR)"
    for pattern, n in _VALID_SEQUENCES:
        replacement = " || ".join(f"{_MARK} || '\\{i}'" for i in range(1, n + 1))
        expr = f"regexp_replace({expr}, '{pattern}', {replacement}, 'g')"
    expr = f"regexp_replace({expr}, '\\\\x[0-9A-F][0-9A-F]', {_MARK} || 'EF' || {_MARK} || 'BF' || {_MARK} || 'BD', 'g')"
    return f"decode(CAST(replace({expr}, {_MARK}, '\\x') AS BLOB))"


def _lines(text: str) -> str:
    parts = f"regexp_split_to_array({text}, '\\r\\n|\\r|\\n')"
    return f"(CASE WHEN {parts}[-1] = '' THEN list_slice({parts}, 1, len({parts}) - 1) ELSE {parts} END)"


def _scan(root: str) -> str:
    """corpus_scan of one root."""
    return f"""
    SELECT doc_id, label, doc_name, content, modified_at, n_bytes FROM (
      SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, content DESC) AS rn FROM (
        SELECT string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS doc_name,
               label || '/' || doc_name AS doc_id, content, modified_at, n_bytes
        FROM corpus_files WHERE starts_with(path, 'corpus/{root}/')
      ) WHERE length(label) > 0 AND length(doc_name) > 0
          AND NOT (starts_with(doc_name, '_') OR starts_with(doc_name, '.'))
    ) WHERE rn = 1"""


_BUCKET = "CAST(('0x' || substr(md5('42:' || doc_id), 1, 8)) AS UBIGINT) % 5002"


def _base(root: str = "topics") -> str:
    """Common table expressions: docs, split, lines, terms (line terms) and tokens."""
    return f"""
WITH docs AS ({_scan(root)}),
split AS (SELECT doc_id, label, doc_name, content,
                 CASE WHEN {_BUCKET} < 501 THEN 'test' ELSE 'train' END AS split FROM docs),
texts AS (SELECT doc_id, label, {decoded('content')} AS text FROM docs),
line_lists AS (SELECT doc_id, label, {_lines('text')} AS lines FROM texts),
term_lists AS (SELECT doc_id, label, list_filter(lines, lambda x: regexp_matches(x, '[^\\x00-\\x20]')) AS terms
               FROM line_lists),
terms AS (SELECT doc_id, label, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM term_lists),
train_terms AS (SELECT t.label, t.term FROM terms t JOIN split s USING (doc_id) WHERE s.split = 'train'),
ct AS (SELECT label, term, count(*) AS n FROM train_terms GROUP BY ALL),
cls AS (SELECT label, count(*) AS n_docs FROM split WHERE split = 'train' GROUP BY label),
tot AS (SELECT (SELECT sum(n_docs) FROM cls) AS n_all, (SELECT sum(n) FROM ct) AS t_all,
               (SELECT count(DISTINCT term) FROM ct) AS v_all),
dc AS (SELECT c.label, coalesce(count(ct.term), 0) AS d, coalesce(sum(ct.n), 0) AS l
       FROM cls c LEFT JOIN ct USING (label) GROUP BY c.label),
test_tf AS (SELECT t.doc_id, t.term, count(*) AS tf FROM terms t JOIN split s USING (doc_id)
            WHERE s.split = 'test' GROUP BY ALL),
test_docs AS (SELECT doc_id, doc_name FROM split WHERE split = 'test'),
compat_scores AS (
  SELECT d.doc_id, c.label,
         ln(c.n_docs / tot.n_all) + coalesce(sum(tf.tf * coalesce(ln((ct.n + 1) / (dc.d + tot.t_all)),
                                                              ln(1.0 / tot.t_all))), 0) AS score
  FROM test_docs d CROSS JOIN cls c CROSS JOIN tot JOIN dc ON dc.label = c.label
  LEFT JOIN test_tf tf ON tf.doc_id = d.doc_id
  LEFT JOIN ct ON ct.label = c.label AND ct.term = tf.term
  GROUP BY d.doc_id, c.label, c.n_docs, tot.n_all),
laplace_scores AS (
  SELECT d.doc_id, c.label,
         ln(c.n_docs / tot.n_all) + coalesce(sum(tf.tf * ln((coalesce(ct.n, 0) + 1) / (dc.l + tot.v_all))), 0) AS score
  FROM test_docs d CROSS JOIN cls c CROSS JOIN tot JOIN dc ON dc.label = c.label
  LEFT JOIN test_tf tf ON tf.doc_id = d.doc_id
  LEFT JOIN ct ON ct.label = c.label AND ct.term = tf.term
  GROUP BY d.doc_id, c.label, c.n_docs, tot.n_all),
compat_ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, label) AS rk
                  FROM compat_scores),
predictions AS (SELECT doc_id, label AS predicted, score FROM compat_ranked WHERE rk = 1),
labelled AS (SELECT doc_id, predicted, split_part(doc_id, '/', 1) AS label,
                    coalesce(predicted = split_part(doc_id, '/', 1), false) AS correct FROM predictions),
pred_cls AS (SELECT predicted AS label, count(*) AS n_pred, count(*) FILTER (WHERE correct) AS tp
             FROM labelled GROUP BY predicted),
true_cls AS (SELECT label, count(*) AS n_true FROM labelled WHERE label IS NOT NULL GROUP BY label),
confusion AS (SELECT p.label, p.tp, p.n_pred - p.tp AS fp, coalesce(t.n_true, 0) - p.tp AS fn,
                     (SELECT count(*) FROM labelled) - p.n_pred - coalesce(t.n_true, 0) + p.tp AS tn
              FROM pred_cls p LEFT JOIN true_cls t USING (label)),
metrics AS (SELECT label, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                   CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
                   CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1 FROM confusion)
"""


def _both_roots() -> str:
    return f"""
WITH docs AS (SELECT 'topics/' || doc_id AS doc_id, content FROM ({_scan('topics')})
              UNION ALL SELECT 'regions/' || doc_id AS doc_id, content FROM ({_scan('regions')})),
tokens AS (SELECT doc_id, unnest(regexp_extract_all({decoded('content')}, '[^ \\t\\n\\r\\f]+')) AS term FROM docs),
postings AS (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY ALL)
"""


def _exports() -> str:
    return r"""
WITH lines AS (SELECT *, split_part(file_path, '/', 2) AS run, split_part(file_path, '/', 3) AS kind,
                      regexp_replace(line, '\r$', '') AS text FROM count_exports),
fielded AS (SELECT *, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS f FROM lines
            WHERE kind IN ('doc_type', 'term_counts')),
parsed AS (SELECT *, (CASE WHEN kind = 'doc_type' THEN len(f) = 2 ELSE len(f) = 3 END)
                     AND regexp_full_match(coalesce(f[-1], ''), '[0-9]+') AS valid FROM fielded),
firsts AS (SELECT *, line_no > min(line_no) OVER (PARTITION BY file_path, line) AS repeat FROM parsed)
"""


CORPUS_SCAN_SQL = _scan("topics")

DOC_KEYS_SQL = """
SELECT path, label || '/' || doc_name AS doc_id, label, doc_name FROM (
  SELECT path, string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS doc_name FROM corpus_files)
WHERE length(label) > 0 AND length(doc_name) > 0"""

CORPUS_UNION_SQL = f"""
SELECT 'topics' AS root, doc_id, label, doc_name, content FROM ({_scan('topics')})
UNION ALL SELECT 'regions' AS root, doc_id, label, doc_name, content FROM ({_scan('regions')})"""

CORPUS_LINE_SCAN_SQL = _base() + """
SELECT doc_id, label, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM line_lists"""

LINE_TERMS_SQL = _base() + "SELECT doc_id, label, pos, term FROM terms"

WHITESPACE_TERMS_SQL = _base() + """,
tl AS (SELECT doc_id, label, regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS toks FROM texts)
SELECT doc_id, label, generate_subscripts(toks, 1) AS pos, unnest(toks) AS term FROM tl"""

TRAIN_TEST_SPLIT_SQL = _base() + "SELECT doc_id, label, split FROM split"

SPLIT_SIZES_SQL = _base() + "SELECT split, count(*) AS n_docs FROM split GROUP BY split"

SPLIT_LEAK_CHECK_SQL = _base() + """
SELECT doc_name, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test
FROM split GROUP BY doc_name HAVING n_train > 0 AND n_test > 0"""

DOC_TERM_COUNTS_SQL = _base() + "SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL"

CLASS_DOC_COUNTS_SQL = _base() + "SELECT label, count(*) AS n_docs FROM docs GROUP BY label"

CLASS_TERM_COUNTS_SQL = _base() + "SELECT label, term, count(*) AS n FROM terms GROUP BY ALL"

DOC_INVENTORY_SQL = _base() + "SELECT label, doc_name, count(*) AS n FROM docs GROUP BY ALL"

DOC_TOTAL_SQL = _base() + "SELECT count(*) AS n_docs FROM (SELECT DISTINCT label, doc_name FROM docs)"

TERM_TOTAL_SQL = _base() + "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tokens FROM ct"

CLASS_VOCAB_SIZES_SQL = _base() + "SELECT label, d AS n_terms FROM dc"

CLASS_CATALOG_SQL = _base() + """
SELECT label, n_docs, CAST(sum(n_docs) OVER (ORDER BY label ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_docs,
       CAST(sum(n_docs) OVER () AS BIGINT) AS total_docs FROM cls"""

TRUTH_LABELS_SQL = _base() + "SELECT doc_name, max(label) AS label FROM docs GROUP BY doc_name"

SHARED_NAMES_SQL = _base() + """
SELECT doc_name, count(DISTINCT label) AS n_labels, list_sort(list(DISTINCT label)) AS labels,
       count(DISTINCT content) = 1 AS same_content
FROM docs GROUP BY doc_name HAVING count(DISTINCT label) >= 2"""

DOC_LENGTHS_SQL = _base() + """
SELECT t.doc_id, t.label, CAST(octet_length(d.content) AS BIGINT) AS n_bytes, len(l.lines) AS n_lines,
       len(tl.terms) AS n_terms, len(list_distinct(tl.terms)) AS n_distinct,
       len(regexp_extract_all(t.text, '[^ \\t\\n\\r\\f]+')) AS n_tokens
FROM texts t JOIN docs d USING (doc_id) JOIN line_lists l USING (doc_id) JOIN term_lists tl USING (doc_id)"""

CLASS_LOG_PRIORS_SQL = _base() + "SELECT label, ln(n_docs / (SELECT n_all FROM tot)) AS log_prior FROM cls"

TERM_LIKELIHOODS_COMPAT_SQL = _base() + """
SELECT ct.label, ct.term, (ct.n + 1) / (dc.d + tot.t_all) AS prob FROM ct JOIN dc USING (label) CROSS JOIN tot"""

TERM_LIKELIHOODS_LAPLACE_SQL = _base() + """
SELECT ct.label, ct.term, (ct.n + 1) / (dc.l + tot.v_all) AS prob FROM ct JOIN dc USING (label) CROSS JOIN tot
UNION ALL SELECT dc.label, NULL AS term, 1 / (dc.l + tot.v_all) AS prob FROM dc CROSS JOIN tot"""

TRAIN_MODEL_JOB_SQL = _base() + """
SELECT ct.label, ct.term, ln(c.n_docs / tot.n_all) AS log_prior, (ct.n + 1) / (dc.d + tot.t_all) AS prob
FROM ct JOIN dc USING (label) JOIN cls c USING (label) CROSS JOIN tot
UNION ALL SELECT c.label, NULL, ln(c.n_docs / tot.n_all), 1 / tot.t_all FROM cls c CROSS JOIN tot"""

DOC_CLASS_SCORES_SQL = _base() + "SELECT doc_id, label, score FROM compat_scores"

PREDICT_COMPAT_SQL = _base() + "SELECT doc_id, predicted FROM predictions"

PREDICT_TEST_JOB_SQL = _base() + "SELECT doc_id, predicted, score FROM predictions"

PREDICT_LAPLACE_SQL = _base() + """
SELECT doc_id, label AS predicted, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, label) AS rk FROM laplace_scores)
WHERE rk = 1"""

PREDICT_BY_NAME_SQL = _base() + """
SELECT doc_name, label AS predicted FROM (
  SELECT d.doc_name, s.label, row_number() OVER (PARTITION BY d.doc_name ORDER BY round(s.score, 9) DESC, s.label) AS rk
  FROM compat_scores s JOIN test_docs d USING (doc_id)) WHERE rk = 1"""

TOP_CLASSES_SQL = _base() + """
SELECT doc_id, CAST(rk AS INTEGER) AS rank, label, score, max(score) OVER (PARTITION BY doc_id) - score AS gap
FROM compat_ranked QUALIFY rk <= 3"""

SCORE_MARGIN_SQL = _base() + """
SELECT a.doc_id, a.label AS predicted, b.label AS runner_up, a.score - b.score AS margin
FROM compat_ranked a JOIN compat_ranked b ON a.doc_id = b.doc_id AND a.rk = 1 AND b.rk = 2
WHERE a.score - b.score < 1.0"""

CLASS_TOP_TERMS_SQL = _base() + """
SELECT label, CAST(rk AS INTEGER) AS rank, term, n, n / sum(n) OVER (PARTITION BY label) AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rk FROM ct) QUALIFY rk <= 20"""

LABELLED_PREDICTIONS_SQL = _base() + "SELECT doc_id, predicted, label, correct FROM labelled"

CLASS_CONFUSION_SQL = _base() + "SELECT label, tp, fp, fn, tn FROM confusion"

CLASS_CONFUSION_ALL_SQL = _base() + """
SELECT coalesce(p.label, t.label) AS label, coalesce(p.tp, 0) AS tp, coalesce(p.n_pred - p.tp, 0) AS fp,
       coalesce(t.n_true, 0) - coalesce(p.tp, 0) AS fn,
       (SELECT count(*) FROM labelled) - coalesce(p.n_pred, 0) - coalesce(t.n_true, 0) + coalesce(p.tp, 0) AS tn
FROM pred_cls p FULL JOIN true_cls t USING (label)"""

CLASS_METRICS_SQL = _base() + "SELECT label, precision, recall, f1 FROM metrics"

MACRO_F1_SQL = _base() + "SELECT avg(f1) AS macro_f1 FROM metrics"

MICRO_METRICS_SQL = _base() + """
SELECT CASE WHEN sum(tp) + sum(fp) > 0 THEN sum(tp) / (sum(tp) + sum(fp)) END AS precision,
       CASE WHEN sum(tp) + sum(fn) > 0 THEN sum(tp) / (sum(tp) + sum(fn)) END AS recall,
       CASE WHEN 2 * sum(tp) + sum(fp) + sum(fn) > 0 THEN 2 * sum(tp) / (2 * sum(tp) + sum(fp) + sum(fn)) END AS f1
FROM confusion"""

ACCURACY_COUNTS_SQL = _base() + """
SELECT count(*) AS n_total, count(*) FILTER (WHERE correct) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE correct) / count(*) END AS accuracy FROM labelled"""

CONFUSION_MATRIX_SQL = _base() + "SELECT label, predicted, count(*) AS n_docs FROM labelled GROUP BY ALL"

JUDGE_JOB_SQL = _base() + """
SELECT c.label, tp, fp, fn, tn, precision, recall, f1, avg(f1) OVER () AS macro_f1
FROM confusion c JOIN metrics m USING (label)"""

TRAIN_EVALUATE_JOB_SQL = _base() + """
SELECT (SELECT count(*) FROM split WHERE split = 'train') AS n_train, count(*) AS n_test,
       (SELECT count(*) FROM cls) AS n_classes, count(*) FILTER (WHERE correct) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE correct) / count(*) END AS accuracy,
       (SELECT avg(f1) FROM metrics) AS macro_f1 FROM labelled"""

SPLIT_CORPUS_JOB_SQL = _base() + "SELECT doc_id, label, doc_name, split, content FROM split"

CLASS_DOC_COUNTS_JOB_SQL = _base() + "SELECT label, n_docs FROM cls"

CLASS_TERM_COUNTS_JOB_SQL = _base() + "SELECT label, term, n FROM ct"

DOC_INVENTORY_JOB_SQL = _base() + "SELECT label, doc_name, count(*) AS n FROM split WHERE split = 'train' GROUP BY ALL"

REGION_PREDICT_SQL = _base("regions") + "SELECT doc_id, predicted, score FROM predictions"

TERM_POSTINGS_SQL = _both_roots() + "SELECT term, doc_id, tf FROM postings"

INVERTED_INDEX_SQL = _both_roots() + """
SELECT term, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings,
       string_agg(doc_id || ':' || tf || ';', '' ORDER BY doc_id) AS postings_text
FROM postings GROUP BY term"""

INVERTED_INDEX_JOB_SQL = INVERTED_INDEX_SQL

TERM_DOC_FREQ_SQL = _both_roots() + """
SELECT term, count(*) AS df, sum(tf) AS cf, count(*) / (SELECT count(*) FROM docs) AS df_share
FROM postings GROUP BY term"""

INBOX_CURRENT_SQL = """
SELECT doc_key, delivery_id, sent_at, content, n_deliveries, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY sent_at DESC, delivery_id) AS rk,
         count(*) OVER (PARTITION BY doc_key) AS n_deliveries,
         (SELECT count(*) FROM (SELECT DISTINCT sent_at, content, content IS NULL FROM inbox_docs i2
                                WHERE i2.doc_key = i.doc_key)) AS n_versions
  FROM inbox_docs i) WHERE rk = 1"""

STREAM_INBOX_DEDUPE_SQL = """
SELECT delivery_id, doc_key, sent_at, content FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_key, sent_at, content, content IS NULL ORDER BY delivery_id) AS rk
  FROM inbox_docs) WHERE rk = 1"""

CORPUS_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT path, modified_at, n_bytes, content, count(*) AS copies FROM corpus_files GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, content DESC) > 1 AS superseded,
             starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') AS hidden,
             len(string_split(path, '/')) > 4 AS nested,
             try(decode(content)) IS NULL AS bad_utf8,
             contains(CAST(content AS VARCHAR), '\\x0D\\x0A') AS crlf,
             octet_length(content) > 0 AND NOT (ends_with(CAST(content AS VARCHAR), '\\x0A')
                                                OR ends_with(CAST(content AS VARCHAR), '\\x0D')) AS no_final_newline
      FROM d)
SELECT 'hidden' AS issue, CAST(sum(copies) FILTER (WHERE hidden) AS BIGINT) AS n_rows FROM r
UNION ALL SELECT 'empty', CAST(coalesce(sum(copies) FILTER (WHERE n_bytes = 0), 0) AS BIGINT) FROM r
UNION ALL SELECT 'repeated_row', CAST(sum(copies - 1) AS BIGINT) FROM r
UNION ALL SELECT 'superseded', count(*) FILTER (WHERE superseded) FROM r
UNION ALL SELECT 'nested', CAST(coalesce(sum(copies) FILTER (WHERE nested), 0) AS BIGINT) FROM r
UNION ALL SELECT 'bad_utf8', CAST(coalesce(sum(copies) FILTER (WHERE bad_utf8), 0) AS BIGINT) FROM r
UNION ALL SELECT 'crlf', CAST(coalesce(sum(copies) FILTER (WHERE crlf), 0) AS BIGINT) FROM r
UNION ALL SELECT 'no_final_newline', CAST(coalesce(sum(copies) FILTER (WHERE no_final_newline), 0) AS BIGINT) FROM r"""

QUARANTINE_BAD_FILES_SQL = """
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, content DESC) AS rk FROM corpus_files
  WHERE starts_with(path, 'corpus/topics/') OR starts_with(path, 'corpus/regions/')) WHERE rk = 1),
j AS (SELECT path, CASE WHEN starts_with(string_split(path, '/')[-1], '_')
                          OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
                        WHEN n_bytes = 0 THEN 'empty'
                        WHEN try(decode(content)) IS NULL THEN 'bad_utf8'
                        WHEN len(string_split(path, '/')) > 4 THEN 'nested' END AS reason FROM cur)
SELECT path, reason IS NULL AS accepted, reason FROM j"""

CORPUS_LATEST_VERSIONS_SQL = """
SELECT path, modified_at, n_bytes, content, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, content DESC) AS rk,
         (SELECT count(*) FROM (SELECT DISTINCT modified_at, content FROM corpus_files c2 WHERE c2.path = c.path))
           AS n_versions
  FROM corpus_files c) WHERE rk = 1"""

PACK_ROUNDTRIP_SQL = f"SELECT doc_id, label, doc_name, content FROM ({_scan('topics')})"

PACK_CORPUS_JOB_SQL = _base() + "SELECT split, doc_id, content FROM split"

IMPORT_COUNTS_JOB_SQL = _exports() + """
SELECT run, kind, f[1] AS label, CASE WHEN kind = 'term_counts' THEN f[2] END AS term,
       CAST(CAST(f[-1] AS HUGEINT) AS BIGINT) AS n
FROM firsts WHERE valid AND NOT repeat"""

LEGACY_EXPORT_SUMMARY_SQL = r"""
WITH lines AS (SELECT *, split_part(file_path, '/', 2) AS run, split_part(file_path, '/', 3) AS kind,
                      regexp_replace(line, '\r$', '') AS text FROM count_exports),
f AS (SELECT *, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS f FROM lines
      WHERE kind IN ('doc_type', 'term_counts', 'doc_num', 'result')),
v AS (SELECT *, CASE WHEN kind = 'doc_type' THEN len(f) = 2 AND regexp_full_match(coalesce(f[-1], ''), '[0-9]+')
                     WHEN kind = 'term_counts' THEN len(f) = 3 AND regexp_full_match(coalesce(f[-1], ''), '[0-9]+')
                     WHEN kind = 'doc_num' THEN regexp_full_match(text, '(.*?)  (.*)\t([0-9]+)')
                     ELSE regexp_full_match(text, '[^\t]+\t[^\t]+') END AS valid FROM f)
SELECT run, kind, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
       CASE WHEN kind IN ('doc_type', 'term_counts')
            THEN CAST(coalesce(sum(TRY_CAST(f[-1] AS HUGEINT)) FILTER (WHERE valid), 0) AS BIGINT) END AS n_total
FROM v GROUP BY run, kind"""

JUDGE_EXPORTS_SQL = r"""
WITH lines AS (SELECT *, split_part(file_path, '/', 2) AS run, split_part(file_path, '/', 3) AS kind,
                      regexp_replace(line, '\r$', '') AS text FROM count_exports),
truth AS (SELECT run, regexp_extract(text, '^(.*?)  (.*)\t', 2) AS doc_name,
                 max(regexp_extract(text, '^(.*?)  (.*)\t', 1)) AS label
          FROM lines WHERE kind = 'doc_num' AND regexp_matches(text, '^(.*?)  (.*)\t') GROUP BY ALL),
res AS (SELECT run, doc_name, predicted FROM (
          SELECT run, split_part(text, chr(9), 1) AS doc_name, substr(text, strpos(text, chr(9)) + 1) AS predicted,
                 row_number() OVER (PARTITION BY run, split_part(text, chr(9), 1)
                                    ORDER BY file_path DESC, line_no DESC) AS rk
          FROM lines WHERE kind = 'result' AND contains(text, chr(9))) WHERE rk = 1),
lab AS (SELECT r.run, r.predicted, t.label, coalesce(r.predicted = t.label, false) AS correct
        FROM res r LEFT JOIN truth t USING (run, doc_name)),
p AS (SELECT run, predicted AS label, count(*) AS n_pred, count(*) FILTER (WHERE correct) AS tp FROM lab GROUP BY ALL),
t AS (SELECT run, label, count(*) AS n_true FROM lab WHERE label IS NOT NULL GROUP BY ALL),
r AS (SELECT run, count(*) AS n_rows FROM lab GROUP BY run),
c AS (SELECT p.run, p.label, p.tp, p.n_pred - p.tp AS fp, coalesce(t.n_true, 0) - p.tp AS fn,
             r.n_rows - p.n_pred - coalesce(t.n_true, 0) + p.tp AS tn
      FROM p LEFT JOIN t USING (run, label) JOIN r USING (run))
SELECT run, label, tp, fp, fn, tn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END) OVER (PARTITION BY run) AS macro_f1
FROM c"""


def _stream_docs() -> str:
    return f"""
SELECT 'topics' AS root, doc_id, label, doc_name, modified_at, content FROM ({_scan('topics')})
UNION ALL SELECT 'regions', doc_id, label, doc_name, modified_at, content FROM ({_scan('regions')})"""


STREAM_INGEST_CORPUS_SQL = _stream_docs()

STREAM_CLASS_TERM_COUNTS_SQL = CLASS_TERM_COUNTS_SQL

STREAM_INVERTED_INDEX_SQL = TERM_POSTINGS_SQL

STREAM_ARRIVALS_HOURLY_SQL = """
SELECT window_start, root, label, count(*) AS n_files FROM (
  SELECT DISTINCT path, modified_at, date_trunc('hour', modified_at) AS window_start,
         string_split(path, '/')[2] AS root, string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS name
  FROM corpus_files WHERE starts_with(path, 'corpus/'))
WHERE NOT (starts_with(name, '_') OR starts_with(name, '.')) AND length(label) > 0 AND length(name) > 0
GROUP BY ALL"""

TOPIC_REGION_OVERLAP_SQL = f"""
SELECT t.label AS topic, r.label AS region, count(DISTINCT t.doc_name) AS n_stories
FROM ({_scan('topics')}) t JOIN ({_scan('regions')}) r USING (doc_name) GROUP BY ALL"""

# Name of each query with SQL, mapped to it.
ORACLES = {
    name.removesuffix("_SQL").lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
