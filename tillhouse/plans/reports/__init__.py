"""Sales and profit reports over the star schema."""
