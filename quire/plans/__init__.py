"""Jobs of the book-registration platform, each a function of (spark, tables_dir)."""
