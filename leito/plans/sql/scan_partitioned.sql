-- Admission rows of 2024 and later, columns unchanged.
SELECT * FROM admission_records WHERE year >= 2024
