"""Data quality: constraint reports, quality gates that fail a job, and quarantine for bad rows."""
