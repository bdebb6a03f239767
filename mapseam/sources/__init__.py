"""Reading, validating, staging, backing up and publishing tables."""
