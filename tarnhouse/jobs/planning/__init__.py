"""Jobs that exchange master, demand and supply data with the planning system."""
