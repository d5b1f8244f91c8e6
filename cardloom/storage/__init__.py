"""Storage for the jobs: date-partitioned layers, versioned tables and scratch space."""
