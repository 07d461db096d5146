"""Reusable DataFrame operators: de-duplication, current versions, top-k and global ranks."""
