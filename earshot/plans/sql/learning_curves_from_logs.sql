WITH lines AS (
    SELECT file_path, line_no, line_text,
        regexp_replace(file_path, '-step\d+\.log$', '') AS run_name,
        try_cast(regexp_extract(file_path, '-step(\d+)\.log$', 1) AS BIGINT) AS step,
        regexp_extract(
            line_text, '^Debug: epoch (\d+) the total cost function is ([^[:space:]]+)[[:space:]]*$', ['epoch', 'cost']
        ) AS logged
    FROM file_lines
    WHERE file_kind = 'logs' AND regexp_matches(file_path, '-step\d+\.log$')
), in_force AS (
    SELECT *, last_value(if(contains(line_text, 'New model config'), line_text, NULL) IGNORE NULLS)
        OVER (PARTITION BY run_name ORDER BY step, line_no) AS settings
    FROM lines
)
SELECT file_path, line_no, run_name, step, try_cast(logged.epoch AS BIGINT) AS epoch,
    row_number() OVER (PARTITION BY run_name ORDER BY step, line_no) - 1 AS run_epoch,
    CASE WHEN isfinite(try_cast(logged.cost AS DOUBLE)) THEN try_cast(logged.cost AS DOUBLE) END AS cost,
    try_cast(regexp_extract(settings, 'rank = (-?\d+)', 1) AS BIGINT) AS factor_rank,
    try_cast(regexp_extract(settings, 'lambda = ([-+.\deE]*\d)', 1) AS DOUBLE) AS reg_lambda,
    try_cast(regexp_extract(settings, 'alpha = ([-+.\deE]*\d)', 1) AS DOUBLE) AS alpha
FROM in_force
WHERE logged.cost <> ''
