"""DataFrame-to-DataFrame operators: items, snapshots, reports, history and quota."""
