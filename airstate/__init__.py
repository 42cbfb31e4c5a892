"""Spark-native export of ADS-B aircraft state.

From the recorder's observations, receiver sessions and raw messages, find
the latest state of each aircraft in any time window, normalise it into
readsb-style records, and produce live snapshots, whole-session exports and
time-zone-aware daily replays as DataFrames or ``aircraft.json`` documents.
"""
