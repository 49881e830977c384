SELECT df, count(*) AS n_terms FROM dfs GROUP BY df
