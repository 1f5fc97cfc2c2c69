"""District boundary analyses: geometry validation, redistricting impact and spherical spatial joins."""
