"""Warehouse batch jobs: landing, the silver and raw loads, the gold refresh and maintenance."""
