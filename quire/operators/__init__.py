"""DataFrame-to-DataFrame operators, independent of the book preset."""
