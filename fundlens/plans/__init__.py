"""Jobs that publish the summary: daily run, backdate, backfill and resume."""
