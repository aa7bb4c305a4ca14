"""Readers for the payment archive, the CSV exports, the payment topic and the client register."""
