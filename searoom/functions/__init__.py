"""Scalar functions: geodesy, time, ordering, CSV fields, labels and GeoJSON."""
