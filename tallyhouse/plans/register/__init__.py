"""Plans for the register: batches of municipality names, departments and populations."""
