WITH p AS (SELECT run, kind, term, count(DISTINCT doc_id) AS postings FROM posting_lines WHERE status = 'valid' GROUP BY ALL),
r AS (SELECT run, kind, CAST(sum(postings) AS BIGINT) AS run_postings FROM p GROUP BY ALL)
SELECT run, kind, term, postings, run_postings, postings / run_postings AS posting_share
FROM p JOIN r USING (run, kind) WHERE postings / run_postings > 0.01
