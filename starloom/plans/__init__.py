"""End-to-end batch jobs: read, clean, load and validate. Each is a plain, schedulable function."""
