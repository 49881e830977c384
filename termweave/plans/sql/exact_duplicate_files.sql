SELECT path, min(path) OVER (PARTITION BY body) AS group_path, count(*) OVER (PARTITION BY body) AS group_size
FROM docs QUALIFY group_size >= 2
