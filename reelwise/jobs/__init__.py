"""End-to-end batch jobs. Each reads its input, writes its result to a folder and produces a run report.

A job returns the ``store.Version`` that it committed. The version's ``notes`` hold the report, which is also
logged and saved in the manifest.
"""
