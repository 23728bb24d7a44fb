CASE subway_id
    WHEN '1001' THEN '1호선'
    WHEN '1002' THEN '2호선'
    WHEN '1003' THEN '3호선'
    WHEN '1004' THEN '4호선'
    WHEN '1005' THEN '5호선'
    WHEN '1006' THEN '6호선'
    WHEN '1007' THEN '7호선'
    WHEN '1008' THEN '8호선'
    WHEN '1009' THEN '9호선'
    WHEN '1063' THEN '경의중앙선'
    WHEN '1065' THEN '공항철도'
    WHEN '1067' THEN '경춘선'
    WHEN '1075' THEN '수인분당선'
    WHEN '1077' THEN '신분당선'
    WHEN '1092' THEN '우이신설선'
    WHEN '1093' THEN '서해선'
    ELSE ''
END
