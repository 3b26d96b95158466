"""Statistics on the fact table. The survey is observational, so results do not imply causation."""
