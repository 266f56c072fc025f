"""Jobs over the warehouse tables: each takes a session and the folder holding
the input tables and returns the result DataFrame (lazy unless the job has to
store a table on the way)."""
