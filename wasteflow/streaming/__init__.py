"""Streaming jobs: vehicle admission, plant capacity, change audit and live daily totals."""
