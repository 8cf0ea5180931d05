"""Trip reports.

Reports take one row per trip, such as the stored fact table, and aggregate by dimension keys first.
Names are then joined onto the much smaller aggregated result.
"""
