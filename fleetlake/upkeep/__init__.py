"""Maintenance jobs for the lake's tables. None of them modifies a landed feed."""
