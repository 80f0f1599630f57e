"""Jobs that reconcile events across releases and dataset versions."""
