"""The municipal sheet: daily deaths with one line per municipality and one column per day."""
