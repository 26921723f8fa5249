"""Product master jobs: units, costs, successors and attributes."""
