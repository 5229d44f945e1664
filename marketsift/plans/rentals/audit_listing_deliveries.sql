-- Each site's weekly delivery, judged week after week against the one that is served for the site.
WITH RECURSIVE delivered AS (
    SELECT *, date_trunc('week', loaded_at)::DATE AS week_start FROM listing_records WHERE loaded_at IS NOT NULL
),
weeks AS (SELECT week_start, row_number() OVER (ORDER BY week_start) AS step FROM delivered GROUP BY week_start),
listings AS (
    FROM delivered
    WHERE price > 1000 AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY site, week_start, link ORDER BY captured_at DESC, record_id DESC) = 1
),
figures AS (
    SELECT site, week_start,
        {
            'week': week_start,
            'size': count(*),
            'median': median(price) FILTER (isfinite(price)),
            'filled': [
                avg(if(title <> '', 1, 0)), avg(if(trim(address, ' ') <> '', 1, 0)),
                avg(if(area_m2 > 0, 1, 0)), avg(if(bedrooms > 0, 1, 0))
            ]
        } AS own
    FROM listings
    GROUP BY site, week_start
),
audit(site, step, own, fault, held, served) AS (
    SELECT site, 0::BIGINT, any_value(own) FILTER (false), NULL::VARCHAR, 0, any_value(own) FILTER (false)
    FROM figures
    GROUP BY site
    UNION ALL
    SELECT site, step, own, found, if(is_held, held + 1, 0), if(is_held, served, own)
    FROM (
        SELECT a.site, weeks.step, f.own, held, served,
            CASE
                WHEN f.own IS NULL THEN 'silent'
                WHEN f.own.size < 0.5 * served.size THEN 'shrunk'
                WHEN f.own.median > 1.5 * served.median OR served.median > 1.5 * f.own.median THEN 'drifted'
                WHEN list_max([pair[1] - pair[2] FOR pair IN list_zip(served.filled, f.own.filled)]) > 0.25
                    THEN 'emptied'
            END AS found,
            found IS NOT NULL AND served IS NOT NULL AND held < 2 AS is_held
        FROM audit AS a
        JOIN weeks ON weeks.step = a.step + 1
        LEFT JOIN figures AS f ON f.site IS NOT DISTINCT FROM a.site AND f.week_start = weeks.week_start
    )
)
SELECT site, week_start, coalesce(own.size, 0) AS listings, own.median AS median_price, fault, held AS weeks_held,
    served.week AS served_week
FROM audit JOIN weeks USING (step)
