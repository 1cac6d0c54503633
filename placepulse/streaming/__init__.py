"""Per-row place features over release files as they arrive."""
