"""Structured Streaming jobs over a landing area that receives files.

A streaming landing area has one folder per feed (``feed_india``,
``feed_usa``, ``feed_france``); each new file holds the records of landed
files in that feed's table layout.  The jobs read the folders as file
streams, so the checkpoint records which files were processed and a
restarted query resumes where it stopped.
"""
