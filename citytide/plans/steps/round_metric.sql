SELECT admin_dong_code, hour_at, printf('%.3f', bus_congestion_avg)::DOUBLE AS bus_congestion_avg,
       printf('%.3f', subway_wait_avg_s)::DOUBLE AS subway_wait_avg_s,
       printf('%.3f', parking_occupancy_avg)::DOUBLE AS parking_occupancy_avg
FROM zone_hourly
