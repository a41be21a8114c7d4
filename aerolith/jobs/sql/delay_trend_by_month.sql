-- Flights, cancellations and average delays per calendar month of the flight date.
SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month,
       count(*) AS flights, count(*) FILTER (WHERE Cancelled) AS cancelled,
       avg(CarrierDelay) AS AvgCarrierDelay, avg(WeatherDelay) AS AvgWeatherDelay,
       avg(NASDelay) AS AvgNASDelay, avg(SecurityDelay) AS AvgSecurityDelay,
       avg(LateAircraftDelay) AS AvgLateAircraftDelay
FROM {{clean_flights}} AS f
WHERE FlightDate IS NOT NULL
GROUP BY 1, 2
