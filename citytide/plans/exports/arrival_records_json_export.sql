WITH {{records}}
SELECT * EXCLUDE (subway_id, updn_line) FROM records
