"""Structured Streaming jobs: trimming landed files, running QC totals, delivery lateness."""
