"""Writers: CSV snapshots per run key and position-matched table appends."""
