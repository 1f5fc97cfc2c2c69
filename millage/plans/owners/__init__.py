"""Property ownership analysis. Owner names are normalized before comparison, and unknown owners are excluded."""
