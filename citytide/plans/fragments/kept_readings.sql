kept_readings AS (
    SELECT * FROM parking_readings
    WHERE event_at IS NOT NULL AND parked_cars >= 0 AND total_spaces > 0
    QUALIFY row_number() OVER (PARTITION BY lot_id, event_at ORDER BY parked_cars DESC, total_spaces DESC) = 1
)
