"""Results maintained incrementally from streaming or scheduled batches."""
