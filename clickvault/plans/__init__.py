"""The silver and gold builds, reports and job entry points."""
