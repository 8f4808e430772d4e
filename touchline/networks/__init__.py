"""Graph analysis of teams linked by matches: connectivity, win chains and ratings."""
