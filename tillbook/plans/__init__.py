"""End-to-end jobs that orchestrate operators and write their results to a store."""
