"""Reports and dataset-level jobs."""
