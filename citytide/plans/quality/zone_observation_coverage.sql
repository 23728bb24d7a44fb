WITH {{facts}}, {{clock_levels}},
gaps AS (
    SELECT code, metric, max(gap) AS longest_gap_hours
    FROM (
        SELECT *, date_diff('hour', lag(hour_at) OVER (PARTITION BY code, metric ORDER BY hour_at), hour_at) - 1 AS gap
        FROM clock_levels
    )
    GROUP BY code, metric
),
seen AS (SELECT *, if(v IS NULL, NULL, date_trunc('hour', hour_at)) AS seen_at FROM metric_rows)
SELECT code, metric, count(v) AS observations, count(DISTINCT seen_at) AS hours_seen,
       count(DISTINCT seen_at::DATE) AS days_seen, min(seen_at)::DATE AS first_date, max(seen_at)::DATE AS last_date,
       count(DISTINCT seen_at) / (24 * (SELECT days FROM ({{date_coverage}}))) AS coverage, longest_gap_hours
FROM seen LEFT JOIN gaps USING (code, metric)
GROUP BY code, metric, longest_gap_hours
