"""End-to-end jobs: loads, mart refreshes and the jobs over stored tables."""
