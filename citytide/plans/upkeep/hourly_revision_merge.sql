WITH winners AS (
    SELECT * FROM zone_hourly_revisions
    WHERE admin_dong_code IS NOT NULL AND hour_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY admin_dong_code, hour_at ORDER BY revised_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
SELECT * FROM zone_hourly ANTI JOIN winners USING (admin_dong_code, hour_at)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, is_retracted) FROM winners WHERE is_retracted IS NOT TRUE
