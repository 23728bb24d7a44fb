listed AS (
    SELECT admin_dong_code AS code, admin_dong AS name, gu
    FROM zone_dim
    WHERE admin_dong_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY admin_dong_code ORDER BY admin_dong DESC NULLS LAST, gu DESC NULLS LAST) = 1
)
