"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Operators take and return DataFrames. They read only their documented columns, so extra input columns
never collide with internal ones. Nothing else in the library depends on this package.
"""
