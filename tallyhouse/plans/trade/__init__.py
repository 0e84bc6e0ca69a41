"""Import dependency of economies and their sectors, computed from input-output tables."""
