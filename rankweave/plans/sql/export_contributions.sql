-- Share of rank each link occurrence carries in the first iteration.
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
)
SELECT line_id, CAST(position AS INTEGER) AS position, src, dst,
       (1.0::DOUBLE / (SELECT n FROM counts)) / out_degree AS contribution
FROM links
