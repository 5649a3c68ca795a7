SELECT buyer_state,
       sum(if(region = 'MAHARASHTRA', net_amt, 0)) AS from_maharashtra,
       sum(if(region = 'KARNATAKA', net_amt, 0)) AS from_karnataka,
       sum(if(region = 'GUJARAT', net_amt, 0)) AS from_gujarat,
       sum(if(region = 'HARYANA', net_amt, 0)) AS from_haryana,
       sum(if(region <> buyer_state, net_amt, 0)) AS interstate_amt
FROM (SELECT *, coalesce(nullif(upper(trim(ship_state, ' ')), ''), 'UNKNOWN') AS buyer_state FROM ${bill_lines})
GROUP BY ALL
