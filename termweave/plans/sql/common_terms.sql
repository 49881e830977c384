SELECT term, df, df / (SELECT n FROM n_docs) AS share FROM dfs WHERE 2 * df >= (SELECT n FROM n_docs)
