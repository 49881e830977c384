WITH g AS (SELECT query, doc_name AS doc_id, avg(grade) AS grade FROM relevance_judgments GROUP BY ALL),
qs AS (SELECT DISTINCT query FROM relevance_judgments),
w AS (SELECT query, unnest(query_words(query)) AS word FROM qs),
s AS (SELECT w.query, i.doc_id, round(sum(i.weight), 6) AS score FROM w JOIN idx i ON i.term = w.word GROUP BY ALL),
r AS (SELECT query, doc_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank FROM s QUALIFY rank <= 10),
rg AS (SELECT r.query, r.rank, coalesce(g.grade, 0) AS grade FROM r LEFT JOIN g USING (query, doc_id)),
run AS (SELECT query, count(*) AS returned, count(*) FILTER (WHERE grade >= 2) / 10.0 AS p10,
               sum((pow(2, grade) - 1) / log2(rank + 1)) AS dcg FROM rg GROUP BY query),
ideal AS (SELECT query, sum((pow(2, grade) - 1) / log2(r + 1)) AS idcg FROM (
            SELECT query, grade, row_number() OVER (PARTITION BY query ORDER BY grade DESC) AS r FROM g WHERE grade IS NOT NULL)
          WHERE r <= 10 GROUP BY query)
SELECT qs.query, CAST(coalesce(run.returned, 0) AS INTEGER) AS returned, coalesce(run.p10, 0.0) AS precision_at_10,
       CASE WHEN ideal.idcg > 0 THEN coalesce(run.dcg, 0.0) / ideal.idcg END AS ndcg_at_10
FROM qs LEFT JOIN run USING (query) LEFT JOIN ideal USING (query)
