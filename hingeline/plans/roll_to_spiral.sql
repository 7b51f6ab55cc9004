WITH latest AS (
    SELECT point_id, max(loaded_at) AS m FROM points GROUP BY point_id
), tied AS (
    SELECT DISTINCT p.* FROM points p JOIN latest l ON p.point_id = l.point_id AND p.loaded_at = l.m
), cur_all AS (
    SELECT *, count(*) OVER (PARTITION BY point_id) > 1 AS ambiguous FROM tied
), cur AS (
    SELECT * EXCLUDE (ambiguous) FROM cur_all WHERE NOT ambiguous
)
SELECT c.point_id, c.dataset_id, [c.features[1], c.features[3]] AS features,
       CASE WHEN c.t >= 10 THEN 1 ELSE 0 END AS label
FROM cur c JOIN datasets d ON c.dataset_id = d.dataset_id
WHERE d.shape = 'roll' AND c.features IS NOT NULL AND len(c.features) = 3
  AND list_bool_and(list_transform(c.features, lambda x: x IS NOT NULL AND isfinite(x)))
  AND c.t IS NOT NULL AND isfinite(c.t)
