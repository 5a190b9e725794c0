"""Relational operators over the feed tables (batch and streaming alike)."""
