"""Table builders, reports, feed and revision jobs, and the batch jobs."""
