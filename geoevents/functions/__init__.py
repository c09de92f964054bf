"""Column expressions: parsing, calendars, grids and planar geometry."""
