"""DataFrame -> DataFrame operators of the search: trips, request grids,
scans, dimensions, fares, enrichment, pairing and leg-log analytics."""
