-- Ledger table after merging every yearly batch by entry id: one row per entry id.
SELECT DISTINCT * FROM ledger_entries
