"""End-to-end jobs over a folder of tables named ``<table>.parquet``.

Each job takes a session and the folder, reads the tables it needs, and
returns a lazy DataFrame, writing intermediate tables under the session's
shared checkpoint folder where the job's steps call for it.
"""
