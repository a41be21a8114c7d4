-- Departure time and its hour (truncated quotient by 100) for every cleaned row.
SELECT DepTime, CAST(trunc(DepTime / 100) AS INTEGER) AS DepTimeHour
FROM {{clean_flights}} AS f
