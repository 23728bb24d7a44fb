WITH messages AS (
    SELECT arvl_msg2 AS msg, trim(arvl_msg2, ' ') AS said, count(*) AS row_count,
           count(*) FILTER (barvl_dt_sec = 0) AS zero_eta_rows
    FROM subway_arrivals
    WHERE arvl_msg2 IS NOT NULL
    GROUP BY arvl_msg2
)
SELECT msg,
       CASE
           WHEN regexp_full_match(said, '(\d{1,4}분 \d{1,4}초|\d{1,4}분|\d{1,4}초) 뒤') THEN 'countdown'
           WHEN regexp_full_match(said, '(?s)\d{1,4}정거장 앞 \(.+\)') THEN 'stops_away'
           WHEN said IN ('앞역 떠남', '앞역 정차') THEN 'previous_stop'
           WHEN said = '곧 들어옴' THEN 'entering'
           WHEN said LIKE '_% 정차' THEN 'standing'
           ELSE 'other'
       END AS kind,
       CASE kind WHEN 'countdown' THEN
           60 * ('0' || regexp_extract(said, '(\d{1,4})분', 1))::INT
           + ('0' || regexp_extract(said, '(\d{1,4})초', 1))::INT
       END AS eta_s,
       CASE kind
           WHEN 'stops_away' THEN try_cast(regexp_extract(said, '\d+') AS INT)
           WHEN 'previous_stop' THEN 1 WHEN 'entering' THEN 0 WHEN 'standing' THEN 0
       END AS stops,
       CASE kind WHEN 'stops_away' THEN said[strpos(said, '(') + 1:-2] WHEN 'standing' THEN said[:-4] END AS place,
       row_count, zero_eta_rows
FROM messages
