"""Array routines that the operators' tasks apply to one bounded batch at a time."""
