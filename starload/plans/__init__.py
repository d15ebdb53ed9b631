"""The order star configuration, the load pipelines and ready-to-run jobs."""
