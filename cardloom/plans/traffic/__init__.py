"""Queries over the search request log. The search box sends one request per keystroke."""
