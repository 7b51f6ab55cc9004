WITH req AS (
    SELECT request_id, any_value(dataset_id) AS dataset_id, any_value(features) AS features, min(received_at) AS received_at
    FROM pending_points GROUP BY request_id
), r AS (
    SELECT q.request_id, q.dataset_id, q.received_at,
        CASE WHEN d.dataset_id IS NULL THEN 'unknown_dataset'
             WHEN q.features IS NULL THEN 'null_features'
             WHEN len(q.features) <> d.width THEN 'bad_width'
             WHEN NOT list_bool_and(list_transform(q.features, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non_finite'
        END AS reason
    FROM req q LEFT JOIN datasets d ON q.dataset_id = d.dataset_id
)
SELECT * FROM r WHERE reason IS NOT NULL
