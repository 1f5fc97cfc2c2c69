"""Compute one bill per property from the roll, lots, abatements and districts."""
