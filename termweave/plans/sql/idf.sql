SELECT term, df, log10(1 + (SELECT n FROM n_docs) / df) AS idf FROM dfs
