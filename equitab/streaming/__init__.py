"""Streaming jobs that keep the latest row per key, and the reports over them.

``upsert`` holds the stream; ``jobs`` applies it to screenings and stored
predictions. The live reports are the same grouped queries as the batch ones, over
the rows that the stream keeps.
"""
