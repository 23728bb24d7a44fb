WITH {{edges}}
SELECT s.code AS code_a, t.code AS code_b, count(*) AS crossings
FROM segments s JOIN segments t ON {{segments_cross}}
GROUP BY 1, 2
HAVING min(s.code) < min(t.code)
