"""Table readers, message decoding and store writers."""
