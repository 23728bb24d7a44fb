WITH {{facts}}
SELECT * FROM facts
