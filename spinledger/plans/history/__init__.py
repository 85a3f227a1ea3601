"""History table maintenance: backfills, repairs, quality checks, change feeds and exports."""
