"""Incremental jobs: streams over arriving records or captures, and batch jobs
that commit progress and resume after a stop."""
