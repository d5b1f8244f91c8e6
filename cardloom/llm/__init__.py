"""Operators that turn a crawl into language model training data. The rest of the library doesn't depend on them."""
