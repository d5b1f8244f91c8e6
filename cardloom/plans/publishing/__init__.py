"""Full export and incremental or validated publishing strategies for the served collection."""
