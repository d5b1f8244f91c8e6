"""Tests for the training-data operators. All texts, vectors and addresses they generate are synthetic."""
