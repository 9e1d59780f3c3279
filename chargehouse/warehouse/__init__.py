"""The warehouse: cleaned dimensions and facts, and the jobs that build and refresh them."""
