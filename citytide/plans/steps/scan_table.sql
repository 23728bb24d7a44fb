SELECT admin_dong_code, hour_at, bus_congestion_avg, subway_wait_avg_s, parking_occupancy_avg FROM zone_hourly
