"""Streaming jobs that incrementally update a stored table as input files arrive.

Each run processes all available input and then stops. Rerun with the same ``output_dir`` to pick up new files
or resume after an interruption. Late data is never dropped, so there are no watermarks.
"""
