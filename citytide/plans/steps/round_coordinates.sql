WITH {{features}}
SELECT code, geometry_type, coordinates FROM features
