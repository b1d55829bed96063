"""Streaming jobs that keep warehouse tables up to date.

Results are unaffected by duplicates, arrival order, batch boundaries or restarts. No job uses a
watermark, because corrections must be applied no matter how late they arrive.
"""
