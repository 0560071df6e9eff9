"""Business operators: pure DataFrame -> DataFrame functions."""
