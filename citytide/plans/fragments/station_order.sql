list_position(['하늬벌', '도담내', '솔미르'], station) NULLS LAST, station NULLS LAST
