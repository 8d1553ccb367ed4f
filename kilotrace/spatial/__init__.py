"""Spatial analyses: grids, areas, places, shared rides and origin-destination flows."""
