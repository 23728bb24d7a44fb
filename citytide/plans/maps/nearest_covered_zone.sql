WITH RECURSIVE {{facts}}, {{neighbours}},
reached(metric, code, hops, source_code) USING KEY (metric, code) AS (
    SELECT DISTINCT metric, code, 0, code FROM metric_rows WHERE v IS NOT NULL
    UNION ALL
    SELECT r.metric, b, min(r.hops) + 1, min(r.source_code)
    FROM reached r
    JOIN neighbours ON a = r.code
    ANTI JOIN recurring.reached known ON known.metric = r.metric AND known.code = b
    GROUP BY r.metric, b
)
SELECT code, metric, hops, source_code
FROM (SELECT code, unnest(['parking', 'bus', 'subway']) AS metric FROM zones) LEFT JOIN reached USING (code, metric)
