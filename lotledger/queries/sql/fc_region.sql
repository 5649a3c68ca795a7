-- The region of the enclosing row's warehouse.
CASE left(fc, 3)
    WHEN 'BOM' THEN 'MAHARASHTRA'
    WHEN 'PNQ' THEN 'MAHARASHTRA'
    WHEN 'BLR' THEN 'KARNATAKA'
    WHEN 'AMD' THEN 'GUJARAT'
    WHEN 'DEL' THEN 'HARYANA'
END
