-- Speed limit of each road description as read and after the [0, 300] bound.
SELECT Num_Acc, catr, vma AS vma_raw, CASE WHEN vma BETWEEN 0 AND 300 THEN vma END AS vma
FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL)
