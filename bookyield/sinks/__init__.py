"""Output sinks: warehouse tables and CSV exports."""
