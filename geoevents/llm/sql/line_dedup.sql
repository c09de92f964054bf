WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, list(number) OVER three AS numbers, list(content) OVER three AS contents
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
    WHERE content != ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), windows AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[n_lines] AS last_line, contents[:n_lines] AS run
    FROM ahead JOIN (VALUES (1), (2), (3)) AS lengths(n_lines) ON n_lines <= len(contents)
), repeats AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1 AND (
        len(run) = 3
        OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 8
        OR count(DISTINCT doc_id) OVER (PARTITION BY run) >= 10
    )
), judged AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS opens_run
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM repeats r WHERE r.doc_id = l.doc_id AND l.number BETWEEN first_line AND last_line
        ) AS gone
        FROM lines l
    )
)
SELECT doc_id,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '')) AS text,
    CAST(count(*) FILTER (opens_run) AS INTEGER) AS n_removed_runs, count(*) FILTER (gone) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
