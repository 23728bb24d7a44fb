WITH {{edges}}
SELECT gu AS district, low[1] AS lon1, low[2] AS lat1, high[1] AS lon2, high[2] AS lat2, min(code) AS code
FROM edges
WHERE gu IS NOT NULL AND low != high
GROUP BY gu, low, high
HAVING count(DISTINCT edges.code) = 1
