"""Build the star schema from staging: full rebuilds, incremental merges, partitioning and export."""
