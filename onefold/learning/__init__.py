"""Models trained on manual review labels and on the product catalogue."""
