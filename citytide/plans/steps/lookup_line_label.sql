SELECT subway_id, {{line_label}} AS line, count(*) AS row_count FROM subway_arrivals GROUP BY subway_id
