WITH {{shown}}
SELECT dense_rank() OVER (ORDER BY {{station_order}})::INT AS station_pos,
       row_number() OVER (PARTITION BY station ORDER BY {{board_order}})::INT AS arrival_pos,
       station,
       strftime(max(event_at) OVER (PARTITION BY station), '%Y-%m-%d %H:%M') AS received,
       strftime(max(event_at) OVER (), '%Y-%m-%d %H:%M') AS snapshot_kst,
       line, service, updn, eta_s, msg, dest, is_last
FROM shown
