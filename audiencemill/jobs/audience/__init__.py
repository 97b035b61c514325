"""Jobs that build mailing lists, batches, control groups and metrics from the extract."""
