"""Column expressions: spreadsheet notation, cell text, wall-clock time, labels and messages."""
