"""Statistical models fitted to the crash data."""
