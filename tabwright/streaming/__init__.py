"""Streaming jobs that incrementally update stored results as new files arrive.

Each call processes all new files and returns the stored result. Call it again with the same
``out_dir``, on a schedule or after a failure, to resume from its checkpoint.
"""
