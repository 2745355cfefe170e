-- Standard ranks of the latest crawl's links with the stop rule on the total change.
WITH links AS MATERIALIZED (
    SELECT src_url AS src, dst_url AS dst
    FROM (SELECT DISTINCT link_id, crawl_id, src_url, dst_url FROM web_links WHERE dst_url IS NOT NULL)
    WHERE crawl_id = (SELECT max(crawl_id) FROM web_links)
), nodes AS MATERIALIZED (
    SELECT src AS id FROM links UNION SELECT dst FROM links
), deg AS MATERIALIZED (
    SELECT n.id, count(l.src) AS out_degree FROM nodes n LEFT JOIN links l ON l.src = n.id GROUP BY n.id
), counts AS (
    SELECT count(*) AS n FROM nodes
), r0 AS MATERIALIZED (
    SELECT id, 1.0::DOUBLE / (SELECT n FROM counts) AS rank FROM nodes
), d1 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r0 r JOIN deg g ON g.id = r.id
), in1 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r0 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r1 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d1.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r0 r LEFT JOIN in1 i ON i.id = r.id, counts c, d1
), d2 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r1 r JOIN deg g ON g.id = r.id
), in2 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r1 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r2 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d2.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r1 r LEFT JOIN in2 i ON i.id = r.id, counts c, d2
), d3 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r2 r JOIN deg g ON g.id = r.id
), in3 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r2 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r3 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d3.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r2 r LEFT JOIN in3 i ON i.id = r.id, counts c, d3
), d4 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r3 r JOIN deg g ON g.id = r.id
), in4 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r3 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r4 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d4.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r3 r LEFT JOIN in4 i ON i.id = r.id, counts c, d4
), d5 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r4 r JOIN deg g ON g.id = r.id
), in5 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r4 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r5 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d5.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r4 r LEFT JOIN in5 i ON i.id = r.id, counts c, d5
), d6 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r5 r JOIN deg g ON g.id = r.id
), in6 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r5 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r6 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d6.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r5 r LEFT JOIN in6 i ON i.id = r.id, counts c, d6
), d7 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r6 r JOIN deg g ON g.id = r.id
), in7 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r6 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r7 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d7.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r6 r LEFT JOIN in7 i ON i.id = r.id, counts c, d7
), d8 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r7 r JOIN deg g ON g.id = r.id
), in8 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r7 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r8 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d8.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r7 r LEFT JOIN in8 i ON i.id = r.id, counts c, d8
), d9 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r8 r JOIN deg g ON g.id = r.id
), in9 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r8 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r9 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d9.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r8 r LEFT JOIN in9 i ON i.id = r.id, counts c, d9
), d10 AS (
    SELECT coalesce(sum(CASE WHEN g.out_degree = 0 THEN r.rank ELSE 0.0::DOUBLE END), 0.0::DOUBLE) AS d
    FROM r9 r JOIN deg g ON g.id = r.id
), in10 AS (
    SELECT l.dst AS id, sum(r.rank / g.out_degree) AS inflow
    FROM links l JOIN r9 r ON r.id = l.src JOIN deg g ON g.id = l.src GROUP BY l.dst
), r10 AS MATERIALIZED (
    SELECT r.id, (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (d10.d / c.n + coalesce(i.inflow, 0.0::DOUBLE)) AS rank
    FROM r9 r LEFT JOIN in10 i ON i.id = r.id, counts c, d10
), deltas AS (
    SELECT 1 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r1 a JOIN r0 b ON a.id = b.id
    UNION ALL SELECT 2 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r2 a JOIN r1 b ON a.id = b.id
    UNION ALL SELECT 3 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r3 a JOIN r2 b ON a.id = b.id
    UNION ALL SELECT 4 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r4 a JOIN r3 b ON a.id = b.id
    UNION ALL SELECT 5 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r5 a JOIN r4 b ON a.id = b.id
    UNION ALL SELECT 6 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r6 a JOIN r5 b ON a.id = b.id
    UNION ALL SELECT 7 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r7 a JOIN r6 b ON a.id = b.id
    UNION ALL SELECT 8 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r8 a JOIN r7 b ON a.id = b.id
    UNION ALL SELECT 9 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r9 a JOIN r8 b ON a.id = b.id
    UNION ALL SELECT 10 AS it, sum(abs(a.rank - b.rank)) AS delta FROM r10 a JOIN r9 b ON a.id = b.id
), final AS (
    SELECT coalesce(min(it) FILTER (WHERE delta < 0.01), 10) AS it FROM deltas
), ranks AS (
    SELECT 1 AS it, id, rank FROM r1
    UNION ALL SELECT 2 AS it, id, rank FROM r2
    UNION ALL SELECT 3 AS it, id, rank FROM r3
    UNION ALL SELECT 4 AS it, id, rank FROM r4
    UNION ALL SELECT 5 AS it, id, rank FROM r5
    UNION ALL SELECT 6 AS it, id, rank FROM r6
    UNION ALL SELECT 7 AS it, id, rank FROM r7
    UNION ALL SELECT 8 AS it, id, rank FROM r8
    UNION ALL SELECT 9 AS it, id, rank FROM r9
    UNION ALL SELECT 10 AS it, id, rank FROM r10
)
SELECT r.id, r.rank FROM ranks r JOIN final f ON r.it = f.it
