"""Where results go: report worksheets, CSV exports, databases and remote services."""
