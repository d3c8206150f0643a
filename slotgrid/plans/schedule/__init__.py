"""Load manually maintained programme worksheets into the schedule table."""
