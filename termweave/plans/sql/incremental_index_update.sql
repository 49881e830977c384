WITH c AS (SELECT change_id, any_value(path) AS path, lower(trim(any_value(op))) AS op, any_value(changed_at) AS changed_at,
                  any_value(body) AS body FROM corpus_changes GROUP BY change_id),
v AS (SELECT * FROM c WHERE op = 'delete' OR (op IN ('create', 'modify') AND body IS NOT NULL)),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1),
snap AS (SELECT path, is_dir, body FROM corpus_files WHERE path NOT IN (SELECT path FROM last)
         UNION ALL SELECT path, false, body FROM last WHERE op <> 'delete'),
nd AS (SELECT base_name(path) AS doc_id, body FROM snap
       WHERE NOT is_dir AND NOT starts_with(base_name(path), '.') AND NOT starts_with(base_name(path), '_')),
nl AS (SELECT doc_id, unnest(split_lines(body)) AS line FROM nd),
nt AS (SELECT doc_id, unnest(line_terms(line)) AS term FROM nl),
cn AS (SELECT term, doc_id, count(*) AS cnt FROM nt GROUP BY ALL),
f AS (SELECT term, count(*) AS df FROM cn GROUP BY term)
SELECT term, doc_id, (1 + log10(cnt)) * log10(1 + (SELECT count(DISTINCT doc_id) FROM nd) / df) AS weight
FROM cn JOIN f USING (term)
