"""Sales patterns by hour of day and day of week."""
