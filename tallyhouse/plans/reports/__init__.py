"""Death reports: daily totals per municipality, which may be late, duplicated or revised."""
