SELECT term, CAST(sum(cnt) AS BIGINT) AS cf, count(*) AS df, log10(1 + (SELECT n FROM n_docs) / count(*)) AS idf
FROM counts GROUP BY term
