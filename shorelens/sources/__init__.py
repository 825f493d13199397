"""Data sources for events, images and schemas."""
