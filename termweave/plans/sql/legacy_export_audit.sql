SELECT run, any_value(kind) AS kind, count(*) AS lines, count(*) FILTER (WHERE status = 'empty') AS empty_lines,
       count(*) FILTER (WHERE status = 'bad') AS bad_lines,
       count(*) FILTER (WHERE status = 'valid') - count(DISTINCT line) FILTER (WHERE status = 'valid') AS repeated_lines,
       count(DISTINCT (term, doc_id)) FILTER (WHERE status = 'valid') AS postings,
       count(DISTINCT doc_id) FILTER (WHERE status = 'valid') AS docs
FROM posting_lines WHERE run IS NOT NULL GROUP BY run
