"""Input tables with fixed schemas."""
