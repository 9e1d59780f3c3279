"""The data lake: one lightly flattened table per source, and the job that loads them."""
