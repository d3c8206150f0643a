"""Counseling slots: the published occupancy matrix, table maintenance, and related metrics."""
