"""Approximate metrics from mergeable, bounded-size sketches that avoid shuffling raw rows."""
