"""Column functions for geometries, grid cells, bearings and map projection."""
