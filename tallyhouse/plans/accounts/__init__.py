"""Per-user asset value and profit: current snapshots, change history and published tables."""
