"""Activity reports for accounts and registered clients."""
