-- Listed files whose whole name has the monthly form, letter case ignored.
SELECT path, file_name FROM landing_files WHERE regexp_full_match(file_name, '(?i)RD[A-Z]{2}[0-9]{4}\.dbc')
