WITH latest AS (
    SELECT point_id, max(loaded_at) AS m FROM points GROUP BY point_id
), tied AS (
    SELECT DISTINCT p.* FROM points p JOIN latest l ON p.point_id = l.point_id AND p.loaded_at = l.m
), cur_all AS (
    SELECT *, count(*) OVER (PARTITION BY point_id) > 1 AS ambiguous FROM tied
), cur AS (
    SELECT * EXCLUDE (ambiguous) FROM cur_all WHERE NOT ambiguous
), one AS (
    SELECT point_id, max(dataset_id) AS dataset_id, bool_or(ambiguous) AS ambiguous,
           any_value(features) AS features, any_value(label) AS label, any_value(t) AS t
    FROM cur_all GROUP BY point_id
), classified AS (
    SELECT o.point_id, o.dataset_id, d.shape, d.width,
        CASE WHEN o.ambiguous THEN 'ambiguous'
             WHEN d.dataset_id IS NULL THEN 'unknown_dataset'
             WHEN o.features IS NULL THEN 'null_features'
             WHEN len(o.features) <> d.width THEN 'bad_width'
             WHEN NOT list_bool_and(list_transform(o.features, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non_finite'
             WHEN NOT coalesce(CASE WHEN d.shape IN ('blobs', 'spiral', 'moons', 'circles') THEN o.label IN (0, 1)
                                    WHEN d.shape = 'embedding' THEN o.label BETWEEN 0 AND 9
                                    WHEN d.shape = 'roll' THEN o.label IS NULL AND o.t IS NOT NULL
                                    ELSE false END, false) THEN 'bad_label'
        END AS reason
    FROM one o LEFT JOIN datasets d ON o.dataset_id = d.dataset_id
), valid AS (
    SELECT c.*, k.shape, k.width FROM cur c JOIN classified k ON c.point_id = k.point_id WHERE k.reason IS NULL
)
SELECT point_id, list_append(features, 1.0::DOUBLE) AS x FROM valid
