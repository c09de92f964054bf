SELECT run_id, status, outputs, nullif(strpos(inputs, ';code='), 0) AS mark, inputs[mark + 6:] AS code_version,
       [path FOR path IN string_split(coalesce(left(inputs, mark - 1), inputs), ',') IF path != ''] AS input_paths
FROM score_runs
