-- Monthly totals per carrier and origin airport over the flights' latest deliveries.
SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month,
       Operating_Airline, OriginAirportID, count(*) AS flights, count(*) FILTER (WHERE Cancelled) AS cancelled,
       CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS CarrierMinutes, count(CarrierDelay) AS CarrierCount,
       CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS WeatherMinutes, count(WeatherDelay) AS WeatherCount,
       CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS NASMinutes, count(NASDelay) AS NASCount,
       CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS SecurityMinutes, count(SecurityDelay) AS SecurityCount,
       CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS LateAircraftMinutes, count(LateAircraftDelay) AS LateAircraftCount
FROM {{revised_flights_merge}} AS f
WHERE FlightDate IS NOT NULL
GROUP BY ALL
