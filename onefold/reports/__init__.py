"""Read-only reports on the source, merge results and the target."""
