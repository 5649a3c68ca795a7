-- All priced lines of a run, billable or not.
WITH demand AS ${routed_demand}
SELECT * FROM ${served_lines}
