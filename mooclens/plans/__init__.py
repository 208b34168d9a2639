"""End-to-end jobs: read tables from a folder, run operators, return or write results."""
