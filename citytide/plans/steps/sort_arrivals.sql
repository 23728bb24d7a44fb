WITH {{shown}}
SELECT station, row_number() OVER (PARTITION BY station ORDER BY {{board_order}})::INT AS arrival_pos,
       line, service, updn, eta_s, msg, dest, is_last
FROM shown
