SELECT doc_id, count(*) AS n_paths, list(path ORDER BY path) AS paths FROM docs GROUP BY doc_id HAVING count(*) >= 2
