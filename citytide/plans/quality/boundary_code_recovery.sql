WITH wanted AS (
    SELECT dong, sigungu, count(*) AS shapes
    FROM zone_boundaries
    WHERE admin_dong_code IS NULL AND boundary_wkt IS NOT NULL
    GROUP BY ALL
)
SELECT dong, sigungu, shapes, count(DISTINCT admin_dong_code) AS candidates,
       if(candidates = 1, min(admin_dong_code), NULL) AS code
FROM wanted
LEFT JOIN zone_dim
  ON nfc_normalize(regexp_replace(dong, '[\pZ\t-\r\x85]', '', 'g'))
   = nfc_normalize(regexp_replace(admin_dong, '[\pZ\t-\r\x85]', '', 'g'))
 AND nfc_normalize(regexp_replace(sigungu, '[\pZ\t-\r\x85]', '', 'g'))
   = nfc_normalize(regexp_replace(gu, '[\pZ\t-\r\x85]', '', 'g'))
GROUP BY dong, sigungu, shapes
