-- Source rows strictly after the target's maximum date (all rows for an empty target).
WITH target AS (SELECT * FROM factor_rows WHERE date_ff_factors < DATE '${FACTORS_SPLIT}')
SELECT * FROM factor_rows
WHERE (SELECT max(date_ff_factors) FROM target) IS NULL
   OR date_ff_factors > (SELECT max(date_ff_factors) FROM target)
