"""Writers for the series, bar store, CSV export, quote log and post archives."""
