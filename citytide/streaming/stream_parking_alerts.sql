WITH RECURSIVE {{kept_readings}},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY event_at) AS turn FROM kept_readings
),
states(lot_id, turn, was_full, is_full) AS (
    SELECT DISTINCT lot_id, 0::BIGINT, false, false FROM numbered
    UNION ALL
    SELECT n.lot_id, n.turn, is_full,
           if(is_full, 10::BIGINT * parked_cars > 8::BIGINT * total_spaces,
              10::BIGINT * parked_cars >= 9::BIGINT * total_spaces)
    FROM states s JOIN numbered n ON n.lot_id = s.lot_id AND n.turn = s.turn + 1
)
SELECT lot_id, event_at, if(is_full, 'full', 'open') AS new_state, parked_cars, total_spaces
FROM states JOIN numbered USING (lot_id, turn)
WHERE is_full != was_full
