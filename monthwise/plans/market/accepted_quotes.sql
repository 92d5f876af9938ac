-- The dated quotes of the files without faults.
SELECT * FROM {{dated_quotes}} ANTI JOIN {{price_file_faults}} USING (batch, file_name)
