"""Operators that analyse ratings directly, without a factor model."""
