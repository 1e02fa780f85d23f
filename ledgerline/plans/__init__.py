"""End-to-end jobs: each reads the raw tables from a folder, runs the Spark plan and returns a
DataFrame (and, for loads, writes the clean store)."""
