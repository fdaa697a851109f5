SELECT *, isoyear(date_appel)::INT AS iso_year
FROM call_logs
WHERE isoyear(date_appel) * 100 + week(date_appel) BETWEEN 202551 AND 202610
