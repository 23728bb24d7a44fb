event_at BETWEEN TIMESTAMP '2026-07-13 16:55:00' AND TIMESTAMP '2026-07-13 18:25:00'
