"""Reading raw exports and storing collections."""
