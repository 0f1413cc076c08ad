"""Order data quality: arithmetic checks, review flags, per-email statuses and run summaries."""
