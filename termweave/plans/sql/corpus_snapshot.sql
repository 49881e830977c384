WITH c AS (SELECT change_id, any_value(path) AS path, lower(trim(any_value(op))) AS op, any_value(changed_at) AS changed_at,
                  any_value(body) AS body FROM corpus_changes GROUP BY change_id),
v AS (SELECT * FROM c WHERE op IN ('delete') OR (op IN ('create', 'modify') AND body IS NOT NULL)),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT path, is_dir, size_bytes, modified_at, body FROM corpus_files WHERE path NOT IN (SELECT path FROM last)
UNION ALL
SELECT path, false, CAST(octet_length(encode(body)) AS BIGINT), changed_at, body FROM last WHERE op <> 'delete'
