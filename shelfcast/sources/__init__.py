"""Source file readers and warehouse table management."""
