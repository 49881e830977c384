WITH c AS (SELECT change_id, any_value(path) AS path, any_value(op) AS op, any_value(changed_at) AS changed_at,
                  any_value(body) AS body, count(*) AS copies FROM corpus_changes GROUP BY change_id),
v AS (SELECT *, lower(trim(op)) AS op_norm,
             CASE WHEN lower(trim(op)) NOT IN ('create', 'modify', 'delete') THEN 'bad_op'
                  WHEN lower(trim(op)) IN ('create', 'modify') AND body IS NULL THEN 'missing_body' END AS reason FROM c)
SELECT change_id, path, copies, op_norm, reason IS NULL AS valid, reason,
       EXISTS (SELECT 1 FROM v v2 WHERE v2.path = v.path AND v2.reason IS NULL
               AND (v2.changed_at > v.changed_at OR (v2.changed_at = v.changed_at AND v2.change_id > v.change_id))) AS superseded
FROM v
