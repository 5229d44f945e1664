"""Jobs that read a table as a file stream and incrementally update a stored result.

Each job takes ``(spark, data_dir, out)``, processes any new files and returns the stored result.
Rerunning with the same ``out`` resumes without losing or duplicating rows. If ``every`` is set to a
trigger interval such as ``"1 minute"``, the job keeps running instead of returning. Late data is always
accepted, so there are no watermarks.
"""
