-- Present links after merging the change feed into the exported link set.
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
), base AS (
    SELECT DISTINCT src, dst FROM links WHERE src <> '' AND dst <> ''
), ch AS (
    SELECT DISTINCT change_id, src_url, dst_url, op, changed_at FROM link_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY src_url, dst_url ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
), dec AS (
    SELECT src_url AS src, dst_url AS dst, op, change_id FROM ranked WHERE rn = 1
)
SELECT coalesce(d.src, b.src) AS src_url, coalesce(d.dst, b.dst) AS dst_url, d.change_id AS last_change_id
FROM base b FULL OUTER JOIN dec d ON b.src = d.src AND b.dst = d.dst
WHERE (d.op IS NULL AND b.src IS NOT NULL) OR d.op = 'add'
