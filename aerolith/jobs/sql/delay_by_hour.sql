-- Average delay per cause for each departure hour of cleaned flights.
SELECT CAST(trunc(DepTime / 100) AS INTEGER) AS DepTimeHour,
       avg(CarrierDelay) AS AvgCarrierDelay, avg(WeatherDelay) AS AvgWeatherDelay,
       avg(NASDelay) AS AvgNASDelay, avg(SecurityDelay) AS AvgSecurityDelay,
       avg(LateAircraftDelay) AS AvgLateAircraftDelay
FROM {{clean_flights}} AS f
GROUP BY 1
