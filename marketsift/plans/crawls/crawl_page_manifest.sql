-- Every URL in each crawl's page range, with its captures.
WITH numbered AS (
    SELECT crawl_id, start_url, paging, unnest(generate_series(first_page, last_page)) AS page_no
    FROM crawls JOIN sites USING (site)
    WHERE paging IN ('page', 'p', 'offset', 'amp_page')
),
expected AS (
    SELECT crawl_id, page_no,
        start_url || CASE WHEN paging = 'amp_page' THEN '&page=' || page_no
                          WHEN page_no = 1 THEN ''
                          WHEN paging = 'offset' THEN '_Desde_' || ((page_no - 1) * 48 + 1) || '_NoIndex_True'
                          ELSE '?' || paging || '=' || page_no END AS url
    FROM numbered
)
SELECT crawl_id, page_no::INTEGER AS page_no, url, count(page_id) AS captures,
    first(page_id ORDER BY captured_at DESC, page_id DESC) AS page_id
FROM expected LEFT JOIN result_pages USING (crawl_id, url)
GROUP BY crawl_id, page_no, url
