-- Targets receiving at least one percent of all distinct links.
WITH l AS (
    SELECT DISTINCT link_id, dst_url FROM web_links WHERE dst_url IS NOT NULL
), c AS (
    SELECT dst_url, count(*) AS links FROM l GROUP BY dst_url
)
SELECT dst_url, links FROM c WHERE links >= 0.01 * (SELECT count(*) FROM l)
