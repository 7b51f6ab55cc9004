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
    SELECT m.*, r.dataset_id, r.feature_map, r.sigma, r.degree, r.gamma, r.label_cut, r.split_seed, r.train_fraction
    FROM m JOIN run_configs r ON m.config_id = r.config_id
), ms AS (
    SELECT model_id, list(weight ORDER BY pos) FILTER (WHERE term = 'mean') AS mean,
           list(weight ORDER BY pos) FILTER (WHERE term = 'scale') AS scale
    FROM m GROUP BY model_id
), contrib AS (
    SELECT v.point_id, v.label, t.model_id, t.config_id, t.dataset_id, t.feature_map, t.label_cut, t.split_seed,
           t.train_fraction,
        CASE WHEN t.term = 'weight' THEN t.weight * (CASE t.feature_map
                 WHEN 'raw' THEN v.features[t.pos + 1]
                 WHEN 'quadratic' THEN [v.features[1], v.features[2], v.features[1] * v.features[2],
                                        v.features[1] * v.features[1], v.features[2] * v.features[2]][t.pos + 1]
                 WHEN 'cubic' THEN [v.features[1], v.features[2], v.features[1] * v.features[2],
                                    v.features[1] * v.features[1] * v.features[2], v.features[1] * v.features[2] * v.features[2],
                                    v.features[1] * v.features[1] * v.features[1], v.features[2] * v.features[2] * v.features[2]][t.pos + 1]
                 WHEN 'radial' THEN [v.features[1], v.features[2], v.features[1] * v.features[1] + v.features[2] * v.features[2]][t.pos + 1]
             END)
             WHEN t.term = 'bias' THEN t.weight
             WHEN t.term IN ('landmark', 'support') AND (t.center IS NULL OR len(t.center) <> len(v.features)) THEN NULL
             WHEN t.term = 'landmark' AND t.feature_map = 'gaussian' THEN t.weight * exp(
                 -list_sum(list_transform(list_zip(v.features, t.center), lambda q: (q[1] - q[2]) * (q[1] - q[2])))
                 / (2 * t.sigma * t.sigma))
             WHEN t.term = 'landmark' AND t.feature_map = 'polynomial' THEN t.weight * pow(
                 1 + list_sum(list_transform(list_zip(v.features, t.center), lambda q: q[1] * q[2])), t.degree)
             WHEN t.term = 'support' THEN t.weight * exp(-t.gamma * list_sum(list_transform(
                 list_zip(list_transform(list_zip(v.features, ms.mean, ms.scale), lambda q: (q[1] - q[2]) / q[3]), t.center),
                 lambda q: (q[1] - q[2]) * (q[1] - q[2]))))
             WHEN t.term = 'intercept' THEN t.weight
             ELSE 0.0 END AS c
    FROM valid v JOIN mc t ON v.dataset_id = t.dataset_id
    LEFT JOIN ms ON ms.model_id = t.model_id
    WHERE t.term IN ('weight', 'bias', 'landmark', 'support', 'intercept')
), scored AS (
    SELECT point_id, model_id, any_value(config_id) AS config_id, any_value(dataset_id) AS dataset_id,
           (sum(c) > 0)::INTEGER AS prediction,
           CASE WHEN any_value(label_cut) IS NOT NULL THEN (any_value(label) >= any_value(label_cut))::INTEGER
                ELSE any_value(label) END AS class,
           CASE WHEN (('0x' || substr(md5(any_value(split_seed)::VARCHAR || ':' || point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0) < any_value(train_fraction)
                THEN 'train' ELSE 'test' END AS part
    FROM contrib GROUP BY point_id, model_id
), counts AS (
    SELECT model_id, count_if(part = 'test')::BIGINT AS n_test,
           count_if(part = 'test' AND class = 1 AND prediction = 1)::BIGINT AS tp,
           count_if(part = 'test' AND class = 0 AND prediction = 1)::BIGINT AS fp,
           count_if(part = 'test' AND class = 1 AND prediction = 0)::BIGINT AS fn,
           count_if(part = 'test' AND class = 0 AND prediction = 0)::BIGINT AS tn
    FROM scored GROUP BY model_id
), all_models AS (
    SELECT DISTINCT m.model_id, m.config_id, r.dataset_id, r.feature_map FROM m JOIN run_configs r ON m.config_id = r.config_id
), card AS (
    SELECT a.model_id, a.config_id, a.dataset_id,
           CASE WHEN a.feature_map IN ('raw', 'quadratic', 'cubic', 'radial') THEN 'linear'
                WHEN a.feature_map IN ('gaussian', 'polynomial') THEN 'kernel' ELSE 'dual' END AS kind,
           coalesce(c.n_test, 0) AS n_test, coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp,
           coalesce(c.fn, 0) AS fn, coalesce(c.tn, 0) AS tn
    FROM all_models a LEFT JOIN counts c ON a.model_id = c.model_id
), card_f1 AS (
    SELECT *, CASE WHEN tp + fp + fn = 0 THEN 0.0 ELSE tp / (tp + 0.5 * (fp + fn)) END AS f1 FROM card
), allc AS (
    SELECT model_id, count_if(class = 1 AND prediction = 1)::BIGINT AS tp, count_if(class = 0 AND prediction = 1)::BIGINT AS fp,
           count_if(class = 1 AND prediction = 0)::BIGINT AS fn, count_if(class = 0 AND prediction = 0)::BIGINT AS tn
    FROM scored GROUP BY model_id
)
SELECT a.model_id, coalesce(c.tp, 0)::BIGINT AS tp, coalesce(c.fp, 0)::BIGINT AS fp, coalesce(c.fn, 0)::BIGINT AS fn,
       coalesce(c.tn, 0)::BIGINT AS tn
FROM (SELECT DISTINCT model_id FROM m) a LEFT JOIN allc c ON a.model_id = c.model_id
