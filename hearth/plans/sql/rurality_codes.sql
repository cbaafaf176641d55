-- ZIP to primary rurality code.
SELECT ZIP_CODE AS zip_code, RUCA1 FROM ruca_codes
