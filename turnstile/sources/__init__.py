"""Reading raw batches and reading, writing and laying out store tables."""
