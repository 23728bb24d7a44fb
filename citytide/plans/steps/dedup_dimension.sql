WITH {{listed_zones}}
SELECT * FROM listed
