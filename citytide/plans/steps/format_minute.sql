SELECT event_at, strftime(event_at, '%Y-%m-%d %H:%M') AS received FROM subway_arrivals
