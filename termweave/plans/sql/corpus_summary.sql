SELECT (SELECT n FROM n_docs) AS documents, (SELECT count(*) FROM docs) AS files,
       (SELECT count(*) FROM lines) AS lines, (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(*) FROM counts) AS postings, (SELECT count(*) FROM dfs) AS terms
