WITH {{edges}}
SELECT s.code AS code_a, t.code AS code_b, count(*) AS shared_segments,
       sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS shared_length
FROM segments s JOIN segments t USING (x1, y1, x2, y2)
WHERE s.code < t.code
GROUP BY 1, 2
