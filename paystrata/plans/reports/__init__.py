"""Reports by city, card company and category."""
