"""The warehouse's jobs as DataFrame plans: staging, facts, dimensions, marts
and reports.  Each function takes DataFrames and returns a lazy DataFrame."""
