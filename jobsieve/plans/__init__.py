"""Jobs: the job store, the batch run, maintenance and the registered queries."""
