SELECT if(billable, region, 'ERRORS') AS section, * FROM ${booked_lines}
UNION ALL BY NAME
SELECT 'DEMAND' AS section, * FROM ${build_demand}
