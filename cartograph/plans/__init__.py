"""End-to-end jobs: read the source tables from a folder, run a report or a load, return a DataFrame."""
