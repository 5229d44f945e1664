-- Fetches, empty ones and blocked ones per site and day.
SELECT site, captured_at::DATE AS capture_day, count(*) AS fetches,
    count(*) FILTER (html IS NULL OR html = '') AS failed,
    count(*) FILTER (regexp_matches(lower(html), 'captcha|unusual activity')) AS blocked,
    (failed + blocked) / fetches AS trouble_share
FROM result_pages
GROUP BY site, capture_day
