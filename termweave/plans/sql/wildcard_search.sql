WITH w AS (SELECT DISTINCT unnest(query_words(query)) AS word FROM valid_requests),
forms AS (SELECT word, unnest(['prefix', 'suffix', 'infix']) AS form FROM w),
m AS (SELECT word, form, term FROM forms JOIN dfs
      ON CASE form WHEN 'prefix' THEN starts_with(term, word) WHEN 'suffix' THEN ends_with(term, word) ELSE contains(term, word) END)
SELECT f.word, f.form, count(DISTINCT m.term) AS terms, count(DISTINCT c.doc_id) AS docs
FROM forms f LEFT JOIN m ON m.word = f.word AND m.form = f.form LEFT JOIN counts c ON c.term = m.term GROUP BY f.word, f.form
