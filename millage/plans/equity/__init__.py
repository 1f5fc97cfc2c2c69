"""Tax equity analyses across districts, property values, housing types and neighbouring properties."""
