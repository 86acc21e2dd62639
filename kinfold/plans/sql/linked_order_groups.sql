WITH RECURSIVE visits AS (SELECT DISTINCT key, image.order_id FROM feed_lines WHERE op = 'UPSERT'),
links AS (SELECT DISTINCT one.order_id AS source, other.order_id AS target
    FROM visits AS one JOIN visits AS other USING (key)),
reachable AS (
    FROM links
    UNION SELECT reachable.source, links.target FROM reachable JOIN links ON links.source = reachable.target
)
SELECT source AS order_id, min(target) AS group_id, count(*) AS group_size FROM reachable GROUP BY source
