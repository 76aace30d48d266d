"""Read and validate external sources: provider feeds, catalogs and exchange rates."""
