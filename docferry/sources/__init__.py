"""Readers for the landed feed, the media file system and earlier runs' state."""
