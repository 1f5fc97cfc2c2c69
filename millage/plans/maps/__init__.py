"""Map datasets: styled points, tiles, exports and proximity queries."""
