"""Audio feature profiles by country, cohort and artist."""
