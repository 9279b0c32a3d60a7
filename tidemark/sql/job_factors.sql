-- Monthly factor rows dated after the stored maximum.
SELECT date_ff_factors AS Date, mkt_rf, smb, hml, rf FROM factor_rows
WHERE date_ff_factors > DATE '${FACTORS_STORED_MAX}'
