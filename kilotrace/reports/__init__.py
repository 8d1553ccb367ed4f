"""Emissions reports by participant, transport mode, time and trip purpose."""
