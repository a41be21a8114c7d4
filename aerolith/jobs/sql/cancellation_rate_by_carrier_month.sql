-- Cancellation rate per operating carrier and calendar month of the flight date.
SELECT Operating_Airline, CAST(year(FlightDate) AS INTEGER) AS year,
       CAST(month(FlightDate) AS INTEGER) AS month, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled) AS cancelled,
       CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS rate
FROM {{clean_flights}} AS f
WHERE FlightDate IS NOT NULL
GROUP BY 1, 2, 3
