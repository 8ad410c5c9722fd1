"""Reading and writing: table loading, the catalog export parser, snapshots and CSV export."""
