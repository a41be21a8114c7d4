-- Flights, cancellations and average delays per operating carrier code, exact text.
SELECT Operating_Airline, count(*) AS flights, count(*) FILTER (WHERE Cancelled) AS cancelled,
       avg(CarrierDelay) AS AvgCarrierDelay, avg(WeatherDelay) AS AvgWeatherDelay,
       avg(NASDelay) AS AvgNASDelay, avg(SecurityDelay) AS AvgSecurityDelay,
       avg(LateAircraftDelay) AS AvgLateAircraftDelay
FROM {{clean_flights}} AS f
GROUP BY Operating_Airline
