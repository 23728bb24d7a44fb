WITH {{features}}
SELECT {{feature_fields}} FROM features
