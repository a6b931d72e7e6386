"""Graph analysis of artist collaborations."""
