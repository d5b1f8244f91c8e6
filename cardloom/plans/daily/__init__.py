"""The daily pipeline: download, format and export."""
