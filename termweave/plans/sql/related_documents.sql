WITH i AS MATERIALIZED (SELECT term, doc_id, weight FROM idx),
f AS (SELECT term FROM i GROUP BY term HAVING count(*) >= 2),
k AS (SELECT doc_id, term FROM i JOIN f USING (term)
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term) <= 10),
s AS (SELECT k.doc_id, i.doc_id AS related_id, round(sum(i.weight), 6) AS score
      FROM k JOIN i USING (term) WHERE i.doc_id <> k.doc_id GROUP BY ALL)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, related_id) AS INTEGER) AS rank, related_id, score
FROM s QUALIFY rank <= 10
