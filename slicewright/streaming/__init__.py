"""Structured Streaming jobs for uploads, log entries, metrics polls and transfer calls.

Input may be out of order, duplicated and arbitrarily late, so there are no watermarks: seen IDs
stay in Spark's state store. Every job checkpoints its progress under its ``target`` and resumes
from there on restart. With a trigger ``interval`` such as ``"1 minute"`` it keeps running;
without one it stops after processing all available input.
"""
