-- Region names as most sources write them, and as the regions table does.
SELECT * FROM (VALUES ('Kedougou', 'Kédougou'), ('Sedhiou', 'Sédhiou'), ('Thies', 'Thiès')) AS names(plain, accented)
