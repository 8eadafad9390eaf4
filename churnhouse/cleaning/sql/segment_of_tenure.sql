-- The lifecycle segment of the column `tenure`.
CASE
    WHEN tenure BETWEEN 0 AND 12 THEN 'New'
    WHEN tenure BETWEEN 13 AND 36 THEN 'Growing'
    WHEN tenure BETWEEN 37 AND 100 THEN 'Loyal'
    ELSE 'nan'
END
