"""End-to-end jobs.  Each job takes a session and the folder holding the input
tables (``<base>/<table>.parquet``) and returns its result as a DataFrame;
jobs that maintain tables do so in a fresh warehouse under the session's
checkpoint folder unless one is passed in."""
