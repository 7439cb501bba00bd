"""Writers (folders, tables, partition replacement) and catalog definitions."""
