"""Features, rating formulas and price recalibration of a motor-insurance portfolio."""
