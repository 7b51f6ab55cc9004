SELECT dataset_id, count(*)::BIGINT AS n_rows, count(DISTINCT point_id)::BIGINT AS n_points,
    count_if(features IS NULL)::BIGINT AS n_null, min(len(features))::INTEGER AS min_width,
    max(len(features))::INTEGER AS max_width
FROM points GROUP BY dataset_id
