"""The corpus queries that plain SQL can state, in DuckDB's dialect."""

import string

_FOLDED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERM = rf"unnest(regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH uses AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} AS term FROM documents) GROUP BY ALL),
counted AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS own_terms, count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(DISTINCT doc_id) FROM uses) AS all_documents, (SELECT sum(tf) FROM uses) AS all_terms
    FROM uses),
weighed AS (
    SELECT *, floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT AS w,
           50 + 50 * own_terms * all_documents // all_terms AS m
    FROM counted),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} AS term FROM benchmark) JOIN weighed USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS "rank", doc_id, score
FROM scored WHERE score > 0 QUALIFY "rank" <= 50"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, [('0x' || sha256('1:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           array_to_string(units[1:low], '') AS head, array_to_string(units[low + 1:high], '') AS middle,
           array_to_string(units[high + 1:n], '') AS tail,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(concat(head))) AS prefix_chars,
       if(form = 'plain', NULL, length(concat(middle))) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut"""

# All but the query's last column, which tells how the result was reached.
EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED} AS folded FROM documents) WINDOW copies AS (PARTITION BY folded)"""
