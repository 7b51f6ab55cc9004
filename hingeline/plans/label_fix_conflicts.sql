WITH latest AS (
    SELECT point_id, max(fixed_at) AS m FROM label_fixes GROUP BY point_id
), at_latest AS (
    SELECT f.* FROM label_fixes f JOIN latest l ON f.point_id = l.point_id AND f.fixed_at = l.m
)
SELECT point_id, max(fixed_at) AS fixed_at, count(*)::BIGINT AS n_fixes,
       (count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_labels,
       arg_max_null(label, fix_id) AS winner_label
FROM at_latest GROUP BY point_id
HAVING count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) >= 2
