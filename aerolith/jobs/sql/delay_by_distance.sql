-- Average delay per cause for each exact distance of cleaned flights.
SELECT Distance,
       avg(CarrierDelay) AS AvgCarrierDelay, avg(WeatherDelay) AS AvgWeatherDelay,
       avg(NASDelay) AS AvgNASDelay, avg(SecurityDelay) AS AvgSecurityDelay,
       avg(LateAircraftDelay) AS AvgLateAircraftDelay
FROM {{clean_flights}} AS f
GROUP BY Distance
