"""Jobs that write tables: warehouse builds, incremental merges, derived marts and report publishing."""
