{{edges}},
zones AS (SELECT DISTINCT code FROM edges),
neighbours AS MATERIALIZED (
    SELECT DISTINCT s.code AS a, t.code AS b
    FROM segments s JOIN segments t USING (x1, y1, x2, y2)
    WHERE s.code != t.code
)
