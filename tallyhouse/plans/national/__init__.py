"""Plans for the national feed: daily cases and deaths per country."""
