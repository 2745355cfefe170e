-- One row per distinct link record with a resolved target.
SELECT DISTINCT link_id, crawl_id, src_url, dst_url, anchor, rel, found_at
FROM web_links
WHERE dst_url IS NOT NULL
