"""Graph analysis of armed actors and their opponents."""
