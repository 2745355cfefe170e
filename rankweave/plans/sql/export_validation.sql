-- One row per (line, format issue).
WITH raw AS (
    SELECT line_id, line,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM adj_lines
), split AS (
    SELECT line_id, line, text,
           CASE WHEN instr(text, chr(9)) > 0 THEN left(text, instr(text, chr(9)) - 1) ELSE text END AS id,
           CASE WHEN instr(text, chr(9)) > 0 THEN substr(text, instr(text, chr(9)) + 1) ELSE '' END AS rest
    FROM raw
), parsed AS (
    SELECT line_id, line, text, id, rest,
           CASE WHEN rtrim(rest, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(rest, ' '), ' ') END AS neighbors,
           rest = '' AS is_dangling
    FROM split
), links AS (
    SELECT line_id, u.pos - 1 AS position, id AS src, neighbors[u.pos] AS dst, len(neighbors) AS out_degree
    FROM parsed, unnest(range(1, len(neighbors) + 1)) AS u(pos)
), counts AS (
    SELECT count(*) AS n,
           CASE WHEN count(*) = 0 THEN 0 ELSE (100 * pow(10, length(CAST(count(*) AS VARCHAR))))::BIGINT END AS s
    FROM adj_lines
), nonblank AS (
    SELECT id, count(*) AS n FROM parsed WHERE text <> '' GROUP BY id
), checks AS (
    SELECT p.line_id, [
        CASE WHEN ends_with(p.line, chr(13)) THEN 'crlf' END,
        CASE WHEN p.text = '' THEN 'blank' END,
        CASE WHEN p.text <> '' AND instr(p.text, chr(9)) = 0 THEN 'no_tab' END,
        CASE WHEN instr(p.id, ' ') > 0 THEN 'space_in_id' END,
        CASE WHEN len(string_split(p.text, chr(9))) > 2 THEN 'extra_tab' END,
        CASE WHEN p.rest <> '' AND rtrim(p.rest, ' ') = '' THEN 'only_spaces' END,
        CASE WHEN list_contains(p.neighbors, '') THEN 'empty_neighbour' END,
        CASE WHEN ends_with(p.rest, ' ') AND rtrim(p.rest, ' ') <> '' THEN 'trailing_space' END,
        CASE WHEN list_contains(p.neighbors, p.id) THEN 'self_link' END,
        CASE WHEN len(list_distinct(list_filter(p.neighbors, lambda x: x <> '')))
                  < len(list_filter(p.neighbors, lambda x: x <> '')) THEN 'repeated_neighbour' END,
        CASE WHEN (p.text <> '' AND coalesce(nb.n, 0) > 1) OR (p.text = '' AND coalesce(nb.n, 0) >= 1)
             THEN 'duplicate_id' END
    ] AS issues
    FROM parsed p LEFT JOIN nonblank nb ON nb.id = p.id
)
SELECT line_id, issue FROM (SELECT line_id, unnest(issues) AS issue FROM checks) WHERE issue IS NOT NULL
