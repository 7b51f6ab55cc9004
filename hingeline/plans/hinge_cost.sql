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
), m AS (
    SELECT DISTINCT model_id, config_id, term, pos, weight, center FROM models
), mc AS (
    SELECT m.*, r.dataset_id, r.feature_map, r.label_cut, r.split_seed, r.train_fraction, r.reg
    FROM m JOIN run_configs r ON m.config_id = r.config_id
), lin AS (
    SELECT v.point_id, t.model_id, any_value(v.label) AS label, any_value(t.label_cut) AS label_cut,
           any_value(t.split_seed) AS split_seed, any_value(t.train_fraction) AS train_fraction,
           sum(CASE WHEN t.term = 'weight' THEN t.weight * (CASE t.feature_map
                 WHEN 'raw' THEN v.features[t.pos + 1]
                 WHEN 'quadratic' THEN [v.features[1], v.features[2], v.features[1] * v.features[2], v.features[1] * v.features[1], v.features[2] * v.features[2]][t.pos + 1]
                 WHEN 'cubic' THEN [v.features[1], v.features[2], v.features[1] * v.features[2], v.features[1] * v.features[1] * v.features[2], v.features[1] * v.features[2] * v.features[2],
                                    v.features[1] * v.features[1] * v.features[1], v.features[2] * v.features[2] * v.features[2]][t.pos + 1]
                 WHEN 'radial' THEN [v.features[1], v.features[2], v.features[1] * v.features[1] + v.features[2] * v.features[2]][t.pos + 1] END)
             WHEN t.term = 'bias' THEN t.weight ELSE 0.0 END) AS score
    FROM valid v JOIN mc t ON v.dataset_id = t.dataset_id WHERE t.feature_map IN ('raw', 'quadratic', 'cubic', 'radial') AND t.term IN ('weight', 'bias')
    GROUP BY v.point_id, t.model_id
), tr AS (
    SELECT model_id, point_id,
           CASE WHEN (CASE WHEN label_cut IS NOT NULL THEN (label >= label_cut)::INTEGER ELSE label END) = 1
                THEN 1.0 ELSE -1.0 END * score AS margin
    FROM lin WHERE (('0x' || substr(md5(split_seed::VARCHAR || ':' || point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0) < train_fraction
), norms AS (
    SELECT model_id, any_value(reg) AS reg, sqrt(sum(weight * weight)) AS norm FROM mc
    WHERE feature_map IN ('raw', 'quadratic', 'cubic', 'radial') AND term IN ('weight', 'bias') GROUP BY model_id
), h AS (
    SELECT model_id, count(*) AS n, avg(greatest(0.0, 1.0 - margin)) AS mean_hinge FROM tr GROUP BY model_id
)
SELECT n.model_id, coalesce(h.n, 0)::BIGINT AS n, h.mean_hinge, n.reg * n.norm + h.mean_hinge AS cost
FROM norms n LEFT JOIN h ON n.model_id = h.model_id
