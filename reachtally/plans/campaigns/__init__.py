"""Breakdowns of the reported campaign metrics by campaign, segment and day."""
