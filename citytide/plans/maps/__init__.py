"""Jobs on zone geometry and the zone adjacency graph."""
