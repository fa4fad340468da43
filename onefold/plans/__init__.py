"""End-to-end jobs that read stored tables, chain operators and publish the results."""
