"""Entity resolution: clustering records into persons and aggregating each person's data."""
