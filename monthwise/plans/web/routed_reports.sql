-- The web rows with their file's kind, their conversion name and their traffic as a number.
SELECT * EXCLUDE (visits, converted_visits, conversion_rate),
    CASE WHEN NOT isnan(visits) THEN visits END AS visits,
    CASE WHEN NOT isnan(converted_visits) THEN converted_visits END AS converted_visits,
    CASE WHEN NOT isnan(conversion_rate) THEN conversion_rate END AS conversion_rate,
    CASE
        WHEN contains(file_name, 'conversion_dashboard') THEN 'conversion'
        WHEN contains(file_name, 'totaltraffic_sources') THEN 'traffic'
    END AS kind,
    CASE WHEN site = 'bazaar.example' THEN concat(site, '-', segment) ELSE site END AS conversion_name,
    CASE
        WHEN channel_traffic = '<5,000.00' THEN 2500
        WHEN regexp_full_match(channel_traffic, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
            AND isfinite(try_cast(channel_traffic AS DOUBLE))
            THEN try_cast(channel_traffic AS DOUBLE)
    END AS amount
FROM web_reports
