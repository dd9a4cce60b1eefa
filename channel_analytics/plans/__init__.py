"""Write plans: the table store, its sinks, the end-to-end load and dashboard refresh."""
