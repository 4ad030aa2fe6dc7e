nullif(regexp_extract(metadata, '"cuit_rp":\s*"*([0-9]+)', 1), '')
