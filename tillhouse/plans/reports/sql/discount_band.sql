-- The label of a fact's discount band.
CASE WHEN discount IS NULL OR discount > 0.3 THEN '30%+'
     WHEN discount > 0.2 THEN '20–30%'
     WHEN discount > 0.1 THEN '10–20%'
     WHEN discount <> 0 THEN '0–10%'
     ELSE '0%' END
