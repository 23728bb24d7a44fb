SELECT arvl_msg2 AS msg, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM subway_arrivals
WHERE arvl_msg2 IS NOT NULL
GROUP BY arvl_msg2
QUALIFY 1000 * estimated_rows >= total_rows
