-- All priced lines of a run with their state and account.
SELECT l.*, ship_state, account_name, account_code
FROM ${run_lines} l
JOIN ${classify_accounts} a ON a.seq = l.first_seq
