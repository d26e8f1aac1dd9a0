"""Table builders, analytic queries, reports, quality checks and jobs."""
