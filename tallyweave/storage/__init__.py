"""Storage for output directories, intermediate snapshots and tables that persist across restarts."""
