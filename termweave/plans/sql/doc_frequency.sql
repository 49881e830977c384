SELECT term, df FROM dfs
