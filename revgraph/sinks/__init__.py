"""Writers: CSV and legacy quoted text layouts, per-seed outputs, the revision store."""
