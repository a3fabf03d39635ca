"""Parse text lines into typed rows, with a rejection reason for each invalid line."""
