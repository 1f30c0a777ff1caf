-- Region names as sheets in the wrong encoding show them, and what they stand for.
SELECT * FROM (VALUES ('SŽdhiou', 'Sédhiou'), ('Thi' || chr(143) || 's', 'Thiès'), ('KŽdougou', 'Kédougou'))
    AS names(garbled, repaired)
