"""Pipeline stages that build or update stored tables, shared by batch and streaming jobs."""
