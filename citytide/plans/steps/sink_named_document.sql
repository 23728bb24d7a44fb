WITH {{listed_zones}}
SELECT 'window.ZONE = ' || to_json(struct_pack(code, name, gu)) || ';' AS document FROM listed
