-- The chart of accounts, unchanged by the CSV round trip.
SELECT * FROM account_map
