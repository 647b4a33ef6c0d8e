"""Structured Streaming jobs.

Each job stores its checkpoint in its output folder, so restarting on the same folder resumes where
it stopped. Each ``start_*`` function returns the running query. By default the query processes all
available data and stops; with an ``every`` interval, such as ``"5 minutes"``, it keeps running.
"""
