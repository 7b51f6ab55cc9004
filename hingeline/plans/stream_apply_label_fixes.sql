WITH winners AS (
    SELECT point_id, arg_max_null(fix_id, (fixed_at, fix_id)) AS fix_id, arg_max_null(label, (fixed_at, fix_id)) AS label,
           arg_max_null(fixed_by, (fixed_at, fix_id)) AS fixed_by, max(fixed_at) AS fixed_at, count(*) AS n_fixes
    FROM label_fixes GROUP BY point_id
)
SELECT point_id, fix_id, label, fixed_at, fixed_by, n_fixes::BIGINT AS n_fixes FROM winners
