"""The users pipeline: from landed responses through a raw log to trusted tables, quality checks and KPIs."""
