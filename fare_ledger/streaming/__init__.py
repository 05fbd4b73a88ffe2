"""Structured Streaming versions of the batch jobs.

Each job takes its input streams and a folder and returns a configured ``DataStreamWriter`` that
can be started with any trigger. The folder holds the checkpoint and the output. Restarting with
the same folder resumes without data loss or duplicates.

None of the jobs uses a watermark. Ledger rows can arrive weeks late and some have timestamps years
in the future, so there is no threshold after which a day could safely be finalized.
"""
