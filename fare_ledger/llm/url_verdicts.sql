WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), winners AS (
    SELECT DISTINCT ON (page.host, page.path) page.host, page.path, rules.host || rules.path AS rule, verdict
    FROM located page
    JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
    ORDER BY length(rule) DESC
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN winners USING (host, path)
