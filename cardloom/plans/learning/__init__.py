"""Lightweight machine learning models of the catalogue and its traffic, trained and applied on Spark."""
