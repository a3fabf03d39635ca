"""I/O for text files, model directories, tables and scratch storage."""
