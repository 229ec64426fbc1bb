"""Writers for catalog, keyed, wide-column and relational tables."""
