WITH folded AS (
    SELECT DISTINCT * FROM points WHERE loaded_at <= TIMESTAMP '2026-04-01 00:00:00'
), tied AS (
    SELECT * FROM folded QUALIFY rank() OVER (PARTITION BY point_id ORDER BY loaded_at DESC) = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY point_id) > 1 AS ambiguous FROM tied
)
SELECT point_id, dataset_id, features, label, t, created_at, loaded_at, source_file, ambiguous
FROM counted WHERE NOT ambiguous
UNION ALL
SELECT DISTINCT point_id, NULL, NULL, NULL, NULL, NULL, loaded_at, NULL, ambiguous
FROM counted WHERE ambiguous
