"""Writers for versioned output folders, TSV files, databases and scratch storage."""
