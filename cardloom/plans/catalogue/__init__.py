"""Catalogue statistics and change tracking over the stored daily snapshots."""
