WITH latest AS (
    SELECT point_id, max(loaded_at) AS m FROM points GROUP BY point_id
), tied AS (
    SELECT DISTINCT p.* FROM points p JOIN latest l ON p.point_id = l.point_id AND p.loaded_at = l.m
), cur_all AS (
    SELECT *, count(*) OVER (PARTITION BY point_id) > 1 AS ambiguous FROM tied
), cur AS (
    SELECT * EXCLUDE (ambiguous) FROM cur_all WHERE NOT ambiguous
), winners AS (
    SELECT point_id, arg_max_null(fix_id, (fixed_at, fix_id)) AS fix_id, arg_max_null(label, (fixed_at, fix_id)) AS label,
           arg_max_null(fixed_by, (fixed_at, fix_id)) AS fixed_by, max(fixed_at) AS fixed_at, count(*) AS n_fixes
    FROM label_fixes GROUP BY point_id
)
SELECT c.point_id, c.dataset_id, c.features,
       CASE WHEN w.fix_id IS NOT NULL THEN w.label ELSE c.label END AS label, w.fix_id, w.fixed_by
FROM cur c LEFT JOIN winners w ON c.point_id = w.point_id
