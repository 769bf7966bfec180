"""Models that impute missing registry data or prioritise members for review."""
