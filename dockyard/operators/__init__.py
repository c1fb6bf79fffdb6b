"""DataFrame-to-DataFrame operators of the intake: gate, events, rows, upsert."""
