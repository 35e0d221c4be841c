"""Power-output model on the hourly feature table."""
