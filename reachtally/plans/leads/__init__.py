"""Analyses that track mailed leads over time."""
