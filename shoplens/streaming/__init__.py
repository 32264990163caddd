"""Structured Streaming jobs over the order and review feeds.

Sources are Parquet folders of feed chunks read with ``maxFilesPerTrigger``;
state lives in the checkpoint folder, and every sink write is keyed by the
micro-batch id (overwrite of that batch's folder), so a restart from the saved
progress neither loses nor repeats rows.
"""
