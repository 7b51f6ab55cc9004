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
), rows AS (
    SELECT r.config_id, r.feature_map, r.solver, r.n_landmarks, r.split_seed, v.point_id, v.features, v.label,
        CASE WHEN r.label_cut IS NOT NULL THEN (v.label >= r.label_cut)::INTEGER ELSE v.label END AS class,
        CASE WHEN (('0x' || substr(md5(r.split_seed::VARCHAR || ':' || v.point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0) < r.train_fraction
             THEN 'train' ELSE 'test' END AS part
    FROM valid v JOIN run_configs r ON v.dataset_id = r.dataset_id
), tr AS (
    SELECT config_id, count(*) AS n_train, count_if(class = 0) AS n0, count_if(class = 1) AS n1
    FROM rows WHERE part = 'train' GROUP BY config_id
), rej AS (
    SELECT dataset_id, count(*) AS n_rejected FROM classified WHERE reason IS NOT NULL GROUP BY dataset_id
), ok AS (
    SELECT config_id, coalesce(
        (CASE WHEN solver = 'subgradient' THEN lr > 0 AND reg >= 0 AND max_iter > 0 ELSE true END)
        AND (CASE WHEN feature_map = 'gaussian' THEN sigma > 0 ELSE true END)
        AND (CASE WHEN feature_map = 'polynomial' THEN degree > 0 ELSE true END)
        AND (CASE WHEN feature_map IN ('gaussian', 'polynomial') THEN n_landmarks > 0 ELSE true END)
        AND (CASE WHEN solver = 'dual' THEN gamma > 0 AND c > 0 ELSE true END), false) AS params_ok, dataset_id
    FROM run_configs
)
SELECT o.config_id, coalesce(tr.n_train, 0)::BIGINT AS n_train, coalesce(rej.n_rejected, 0)::BIGINT AS n_rejected,
       o.params_ok, o.params_ok AND coalesce(tr.n_train, 0) > 0 AND coalesce(tr.n0, 0) > 0 AND coalesce(tr.n1, 0) > 0 AS accept
FROM ok o LEFT JOIN tr ON o.config_id = tr.config_id LEFT JOIN rej ON o.dataset_id = rej.dataset_id
