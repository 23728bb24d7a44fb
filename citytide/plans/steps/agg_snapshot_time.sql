WITH {{shown}}
SELECT count(DISTINCT [station]) AS stations, count(*) AS trains,
       coalesce(strftime(max(event_at), '%Y-%m-%d %H:%M'), '2026-07-13 18:25') AS snapshot_kst
FROM shown
