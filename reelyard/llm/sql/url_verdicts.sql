WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT *,
        (
            SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        ) AS best,
        regexp_matches(
            host, '(^|\.)(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org)$'
        ) AS blocklisted
    FROM parts p
)
SELECT page_id, host, path, best.rule AS rule,
    coalesce(best.verdict, if(blocklisted, 'block', 'allow')) AS verdict, blocklisted
FROM fitted
