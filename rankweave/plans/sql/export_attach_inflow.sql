-- Every node with its previous rank and the rank received in iteration one.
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
), inflow AS (
    SELECT dst AS id, sum((1.0::DOUBLE / (SELECT n FROM counts)) / out_degree) AS inflow FROM links GROUP BY dst
), declared AS (
    SELECT id, arg_max(is_dangling, line_id) AS is_dangling FROM parsed GROUP BY id
), nodes AS (
    SELECT coalesce(d.id, i.id) AS id,
           CASE WHEN d.id IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE / (SELECT n FROM counts) END AS prev_rank,
           coalesce(i.inflow, 0.0::DOUBLE) AS inflow,
           coalesce(d.is_dangling, true) AS is_dangling
    FROM declared d FULL OUTER JOIN inflow i ON d.id = i.id
), d1 AS (
    SELECT coalesce(sum(CASE WHEN is_dangling THEN CAST(least(floor((1.0::DOUBLE / c.n) * c.s), 2147483647) AS BIGINT) ELSE 0 END), 0)::DOUBLE
           / max(c.s) AS d
    FROM parsed, counts c
), ranks1 AS (
    SELECT id, prev_rank, is_dangling,
           (1 - 0.85::DOUBLE) / c.n
           + 0.85::DOUBLE * ((d1.d / c.n + (1 - 0.85::DOUBLE) / c.n) + 0.85::DOUBLE * inflow) AS rank
    FROM nodes, counts c, d1
)
SELECT id, prev_rank, inflow, is_dangling FROM nodes
