"""Basketball players: a cumulative table of season stats, its SCD Type 2 history and related reports."""
