"""Report configuration and scheduling: report definitions, settings files, cadences and periods."""
