"""Change data capture and version history for late-arriving matches, corrections and deletes."""
