"""Structured Streaming versions of the jobs. They tolerate out-of-order or arbitrarily late rows, however batched."""
