"""Statistical models trained and applied with Spark."""
