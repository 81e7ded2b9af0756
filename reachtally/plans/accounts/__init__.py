"""Analyses of X actions by sending account, sequence and lead."""
