"""Operational reports on airlines, gates, equipment and routes.

Unless documented otherwise, functions take source or bronze rows, deduplicate them and report
local times. ``equipment`` is the union of both feeds, as in ``Sources.equipment``.
"""
