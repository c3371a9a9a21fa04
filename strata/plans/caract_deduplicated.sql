-- One copy of each distinct keyed accident row.
SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL
