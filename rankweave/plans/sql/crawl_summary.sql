-- Per crawl: records, resent copies, links, unresolved targets, nodes, self-links, late links.
WITH d AS (
    SELECT DISTINCT link_id, crawl_id, src_url, dst_url, found_at FROM web_links
), rec AS (
    SELECT crawl_id, count(*) AS records, count(DISTINCT link_id) AS ids FROM web_links GROUP BY crawl_id
), lk AS (
    SELECT d.crawl_id,
           count(*) FILTER (WHERE d.dst_url IS NOT NULL) AS links,
           count(*) FILTER (WHERE d.dst_url IS NULL) AS null_targets,
           count(*) FILTER (WHERE d.dst_url IS NOT NULL AND d.src_url = d.dst_url) AS self_links,
           count(*) FILTER (WHERE d.dst_url IS NOT NULL AND d.found_at > c.finished_at) AS late_links
    FROM d LEFT JOIN crawls c ON c.crawl_id = d.crawl_id
    GROUP BY d.crawl_id
), nd AS (
    SELECT crawl_id, count(DISTINCT node) AS nodes
    FROM (SELECT crawl_id, src_url AS node FROM d WHERE dst_url IS NOT NULL
          UNION ALL SELECT crawl_id, dst_url FROM d WHERE dst_url IS NOT NULL)
    GROUP BY crawl_id
)
SELECT rec.crawl_id, c.crawl_name, rec.records, rec.records - rec.ids AS resent_rows, lk.links, lk.null_targets,
       coalesce(nd.nodes, 0) AS nodes, lk.self_links, lk.late_links
FROM rec JOIN lk ON lk.crawl_id = rec.crawl_id
LEFT JOIN nd ON nd.crawl_id = rec.crawl_id
LEFT JOIN crawls c ON c.crawl_id = rec.crawl_id
