"""End-to-end jobs with side effects: sync runs, backfills, retries and landing."""
