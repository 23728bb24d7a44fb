WITH {{features}}
SELECT feature_pos, {{feature_fields}} FROM features
