WITH f AS MATERIALIZED (SELECT term, df FROM dfs),
w AS (SELECT request_id, unnest(query_words(query)) AS word FROM valid_requests),
u AS MATERIALIZED (SELECT word, count(DISTINCT request_id) AS requests FROM w WHERE word NOT IN (SELECT term FROM f) GROUP BY word),
t AS MATERIALIZED (SELECT term, df FROM f WHERE length(term) BETWEEN 3 AND (SELECT max(length(word)) + 1 FROM u)),
-- Words and terms with the character at position i taken out.
wd AS (SELECT word, i, substring(word, 1, i - 1) || substring(word, i + 1) AS v FROM u, range(1, length(word) + 1) r(i)),
td AS (SELECT term, df, i, substring(term, 1, i - 1) || substring(term, i + 1) AS v FROM t, range(1, length(term) + 1) r(i)),
c AS (SELECT word, term, df FROM wd JOIN t ON term = v
      UNION SELECT word, term, df FROM td JOIN u ON word = v
      UNION SELECT word, term, df FROM wd JOIN td USING (i, v)),
b AS (SELECT word, term, df FROM c QUALIFY row_number() OVER (PARTITION BY word ORDER BY df DESC, term) = 1)
SELECT word, requests, b.term AS suggestion, b.df AS suggestion_df FROM u LEFT JOIN b USING (word)
