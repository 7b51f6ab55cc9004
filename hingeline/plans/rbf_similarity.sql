WITH req AS (
    SELECT request_id, any_value(dataset_id) AS dataset_id, any_value(features) AS features
    FROM pending_points GROUP BY request_id
), scorable AS (
    SELECT q.* FROM req q JOIN datasets d ON q.dataset_id = d.dataset_id
    WHERE q.features IS NOT NULL AND len(q.features) = d.width
      AND list_bool_and(list_transform(q.features, lambda x: x IS NOT NULL AND isfinite(x)))
), m AS (
    SELECT DISTINCT model_id, config_id, term, pos, weight, center FROM models
), mc AS (
    SELECT m.*, r.dataset_id, r.feature_map, r.sigma, r.degree, r.gamma, r.label_cut, r.split_seed, r.train_fraction, r.reg
    FROM m JOIN run_configs r ON m.config_id = r.config_id
)
SELECT q.request_id, t.model_id, t.pos,
       exp(-list_sum(list_transform(list_zip(q.features, t.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) / (2 * 0.1 * 0.1)) AS k
FROM scorable q JOIN mc t ON q.dataset_id = t.dataset_id
WHERE t.feature_map = 'gaussian' AND t.term = 'landmark'
