WITH tf AS (SELECT run, term, doc_id, max(value) AS tf FROM posting_lines WHERE status = 'valid' AND kind = 'tf' GROUP BY ALL),
n AS (SELECT run, count(DISTINCT doc_id) AS n FROM tf GROUP BY run),
f AS (SELECT run, term, count(*) AS df FROM tf GROUP BY run, term)
SELECT run, term, doc_id, tf * log10(1 + n / df) AS weight FROM tf JOIN f USING (run, term) JOIN n USING (run)
