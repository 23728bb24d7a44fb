WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT statn_nm AS a,
           regexp_replace(regexp_extract(train_line_nm, '(?s) 방향 / 다음 (.*)', 1), ' \[급행\]\z', '') AS b
    FROM subway_arrivals
    WHERE a IS NOT NULL AND b != ''
),
stations AS (SELECT statn_nm AS station FROM subway_arrivals WHERE statn_nm IS NOT NULL UNION SELECT b FROM links),
origins AS (SELECT station AS origin FROM stations WHERE station IN ('하늬벌', '도담내', '솔미르')),
walks(origin, station, hops) AS (
    SELECT origin, origin, 0 FROM origins
    UNION
    SELECT origin, b, hops + 1 FROM walks JOIN links ON a = station WHERE hops < (SELECT count(*) FROM stations)
),
reached AS (SELECT origin, station, min(hops) AS hops FROM walks GROUP BY ALL),
approaches AS (
    SELECT origin, b AS station, hops + 1 AS hops, min(a) AS via FROM reached JOIN links ON a = station GROUP BY ALL
)
SELECT origin, station, hops, via
FROM (SELECT unnest((SELECT list(origin) FROM origins)) AS origin, station FROM stations)
LEFT JOIN reached USING (origin, station)
LEFT JOIN approaches USING (origin, station, hops)
