"""Readers for the event archive and for repository document dumps."""
