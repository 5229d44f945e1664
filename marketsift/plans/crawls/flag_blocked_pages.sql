-- Whether each result page has the markers of a block page.
SELECT page_id, site,
    regexp_matches(lower(coalesce(html, '')), 'captcha|robot') AS robot_check,
    regexp_matches(lower(coalesce(html, '')), 'captcha|unusual activity') AS activity_check
FROM result_pages
