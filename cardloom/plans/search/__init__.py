"""Card search: single queries, batches of saved searches, indexing, autocomplete and spelling correction."""
