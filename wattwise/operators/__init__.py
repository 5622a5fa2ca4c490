"""Generic DataFrame operators: ranking and tiles, windows, pivots, lists,
de-duplication, calendars, slowly changing dimensions, upserts and reconciliation."""
