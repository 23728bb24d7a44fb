'Feature' AS type, struct_pack(code, name, gu) AS properties,
{'type': geometry_type, 'coordinates': coordinates} AS geometry
