"""Film actor pipelines: a cumulative filmography table, its SCD Type 2 history and the co-star graph."""
