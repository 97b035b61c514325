"""Lazy query plans for the extract and the audience, and their configuration."""
