"""General-purpose DataFrame operators that Spark lacks, or whose naive implementation fails on skewed keys."""
