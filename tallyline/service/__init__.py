"""Jobs that modify the store: loading, reporting, posting and table maintenance."""
