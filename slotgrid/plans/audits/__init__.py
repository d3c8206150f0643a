"""Checks of the assumptions that the reports and reminders make about their sources."""
