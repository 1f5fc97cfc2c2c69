"""Percentile ranking of effective tax rates within each tax class, and the property report that displays it."""
