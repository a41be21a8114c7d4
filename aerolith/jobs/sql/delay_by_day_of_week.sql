-- Flights and average delays per weekday as stated in the files.
SELECT DayOfWeek, count(*) AS flights,
       avg(CarrierDelay) AS AvgCarrierDelay, avg(WeatherDelay) AS AvgWeatherDelay,
       avg(NASDelay) AS AvgNASDelay, avg(SecurityDelay) AS AvgSecurityDelay,
       avg(LateAircraftDelay) AS AvgLateAircraftDelay
FROM {{clean_flights}} AS f
GROUP BY DayOfWeek
