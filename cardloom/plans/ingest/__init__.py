"""The download job and reports on the source API's responses."""
