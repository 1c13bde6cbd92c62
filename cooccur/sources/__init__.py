"""Readers and writers: the raw log, the book catalog, bookshelves and the
tab-separated exports that the daily jobs hand to each other."""
