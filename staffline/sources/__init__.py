"""Readers and writers of the planner's tables."""
