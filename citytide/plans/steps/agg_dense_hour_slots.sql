WITH {{facts}}, {{published_slots}}, {{dense_days}}
SELECT * FROM dense_days
