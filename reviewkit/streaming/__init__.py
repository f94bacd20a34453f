"""Incremental jobs over streamed review deliveries and friendship edges."""
