WITH m AS (
    SELECT DISTINCT model_id, config_id, term, pos, weight, center FROM models
), j AS (
    SELECT m.model_id, any_value(m.config_id) AS config_id, any_value(r.feature_map) AS fm, any_value(r.fit_bias) AS fit_bias,
           any_value(r.n_landmarks) AS n_landmarks, any_value(d.width) AS width,
           count_if(m.term = 'weight') AS n_weight, count_if(m.term = 'bias') AS n_bias,
           count_if(m.term = 'landmark') AS n_landmark, count_if(m.term = 'mean') AS n_mean,
           count_if(m.term IN ('landmark', 'support') AND (m.center IS NULL OR len(m.center) <> d.width)) AS bad_centers
    FROM m LEFT JOIN run_configs r ON m.config_id = r.config_id LEFT JOIN datasets d ON r.dataset_id = d.dataset_id
    GROUP BY m.model_id
), e AS (
    SELECT model_id, config_id, bad_centers, fit_bias, fm, n_bias,
        (CASE WHEN fm = 'raw' THEN width WHEN fm = 'quadratic' THEN 5 WHEN fm = 'cubic' THEN 7 WHEN fm = 'radial' THEN 3
              WHEN fm IN ('gaussian', 'polynomial') THEN n_landmarks WHEN fm = 'standardized' THEN width END)::INTEGER AS expected,
        (CASE WHEN fm IN ('raw', 'quadratic', 'cubic', 'radial') THEN n_weight
              WHEN fm IN ('gaussian', 'polynomial') THEN n_landmark WHEN fm = 'standardized' THEN n_mean END)::INTEGER AS found
    FROM j
)
SELECT model_id, config_id, expected, found, bad_centers::INTEGER AS bad_centers,
       coalesce(found = expected AND bad_centers = 0 AND (CASE WHEN fm IN ('raw', 'quadratic', 'cubic', 'radial')
           THEN (CASE WHEN fit_bias THEN n_bias = 1 ELSE n_bias = 0 END) ELSE true END), false) AS ok
FROM e
