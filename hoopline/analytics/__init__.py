"""Read-only reports on teams, players and data quality."""
