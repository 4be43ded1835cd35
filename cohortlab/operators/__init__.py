"""DataFrame operators: validation, resolution, cohorts, frequencies, summaries, box statistics, responders."""
