"""Per-host analyses of traffic volume, time patterns and visitors."""
