"""Reports and analytics over the retail tables, one module per subject."""
