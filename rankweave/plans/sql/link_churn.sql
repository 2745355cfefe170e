-- Links added, removed and kept per crawl against the previous crawl.
WITH p AS (
    SELECT DISTINCT crawl_id, src_url AS src, dst_url AS dst
    FROM (SELECT DISTINCT link_id, crawl_id, src_url, dst_url FROM web_links WHERE dst_url IS NOT NULL)
), c AS (
    SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS previous_crawl_id
    FROM (SELECT DISTINCT crawl_id FROM p)
)
SELECT c.crawl_id, c.previous_crawl_id,
       (SELECT count(*) FROM p a WHERE a.crawl_id = c.crawl_id
          AND NOT EXISTS (SELECT 1 FROM p b WHERE b.crawl_id = c.previous_crawl_id AND b.src = a.src AND b.dst = a.dst)) AS added,
       (SELECT count(*) FROM p b WHERE b.crawl_id = c.previous_crawl_id
          AND NOT EXISTS (SELECT 1 FROM p a WHERE a.crawl_id = c.crawl_id AND a.src = b.src AND a.dst = b.dst)) AS removed,
       (SELECT count(*) FROM p a WHERE a.crawl_id = c.crawl_id
          AND EXISTS (SELECT 1 FROM p b WHERE b.crawl_id = c.previous_crawl_id AND b.src = a.src AND b.dst = a.dst)) AS kept
FROM c
WHERE c.previous_crawl_id IS NOT NULL
