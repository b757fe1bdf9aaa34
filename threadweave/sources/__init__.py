"""Readers for the archive, the post pool, the comment topic and tick files."""
