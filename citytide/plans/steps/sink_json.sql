{{nested_profiles}}
