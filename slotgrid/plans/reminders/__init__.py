"""Render, deliver and resume reminder campaigns, and analyze their send log."""
